SELECT address_id, address, district, city_id FROM address
