SELECT 'film' AS table_name, film_id AS row_id, 'title' AS column_name, title AS value
FROM film WHERE length(title) > 255
UNION ALL SELECT 'film', film_id, 'rating', rating FROM film WHERE length(rating) > 10
UNION ALL SELECT 'film', film_id, 'replacement_cost', CAST(replacement_cost AS VARCHAR)
FROM film WHERE abs(replacement_cost) > 999.99
UNION ALL SELECT 'film', film_id, 'rental_rate', CAST(rental_rate AS VARCHAR)
FROM film WHERE abs(rental_rate) > 99.99
UNION ALL SELECT 'film', film_id, 'release_year', CAST(release_year AS VARCHAR)
FROM film WHERE release_year < -32768 OR release_year > 32767
UNION ALL SELECT 'film', film_id, 'rental_duration', CAST(rental_duration AS VARCHAR)
FROM film WHERE rental_duration < -32768 OR rental_duration > 32767
UNION ALL SELECT 'film', film_id, 'length', CAST(length AS VARCHAR)
FROM film WHERE length < -32768 OR length > 32767
UNION ALL SELECT 'staff', staff_id, 'first_name', first_name FROM staff WHERE length(first_name) > 45
UNION ALL SELECT 'staff', staff_id, 'last_name', last_name FROM staff WHERE length(last_name) > 45
UNION ALL SELECT 'address', address_id, 'address', address FROM address WHERE length(address) > 50
UNION ALL SELECT 'address', address_id, 'district', district FROM address WHERE length(district) > 20
UNION ALL SELECT 'city', city_id, 'city', city FROM city WHERE length(city) > 50
UNION ALL SELECT 'payment', payment_id, 'amount', CAST(amount AS VARCHAR)
FROM payment WHERE abs(amount) > 999.99
