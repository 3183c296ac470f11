SELECT city_id, city FROM city
