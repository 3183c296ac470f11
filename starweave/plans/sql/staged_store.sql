SELECT store_id, address_id FROM store
