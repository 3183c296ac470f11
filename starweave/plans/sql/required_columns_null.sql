WITH checks(table_name, row_id, column_name, missing) AS (
    SELECT 'film', film_id, 'film_id', film_id IS NULL FROM film
    UNION ALL SELECT 'film', film_id, 'title', title IS NULL FROM film
    UNION ALL SELECT 'film', film_id, 'language_id', language_id IS NULL FROM film
    UNION ALL SELECT 'film', film_id, 'rental_duration', rental_duration IS NULL FROM film
    UNION ALL SELECT 'film', film_id, 'rental_rate', rental_rate IS NULL FROM film
    UNION ALL SELECT 'film', film_id, 'replacement_cost', replacement_cost IS NULL FROM film
    UNION ALL SELECT 'film', film_id, 'last_update', last_update IS NULL FROM film
    UNION ALL SELECT 'film', film_id, 'fulltext', fulltext IS NULL FROM film
    UNION ALL SELECT 'inventory', inventory_id, 'inventory_id', inventory_id IS NULL FROM inventory
    UNION ALL SELECT 'inventory', inventory_id, 'film_id', film_id IS NULL FROM inventory
    UNION ALL SELECT 'inventory', inventory_id, 'store_id', store_id IS NULL FROM inventory
    UNION ALL SELECT 'inventory', inventory_id, 'last_update', last_update IS NULL FROM inventory
    UNION ALL SELECT 'rental', rental_id, 'rental_id', rental_id IS NULL FROM rental
    UNION ALL SELECT 'rental', rental_id, 'rental_date', rental_date IS NULL FROM rental
    UNION ALL SELECT 'rental', rental_id, 'inventory_id', inventory_id IS NULL FROM rental
    UNION ALL SELECT 'rental', rental_id, 'customer_id', customer_id IS NULL FROM rental
    UNION ALL SELECT 'rental', rental_id, 'staff_id', staff_id IS NULL FROM rental
    UNION ALL SELECT 'payment', payment_id, 'payment_id', payment_id IS NULL FROM payment
    UNION ALL SELECT 'payment', payment_id, 'customer_id', customer_id IS NULL FROM payment
    UNION ALL SELECT 'payment', payment_id, 'staff_id', staff_id IS NULL FROM payment
    UNION ALL SELECT 'payment', payment_id, 'rental_id', rental_id IS NULL FROM payment
    UNION ALL SELECT 'payment', payment_id, 'amount', amount IS NULL FROM payment
    UNION ALL SELECT 'payment', payment_id, 'payment_date', payment_date IS NULL FROM payment
    UNION ALL SELECT 'staff', staff_id, 'staff_id', staff_id IS NULL FROM staff
    UNION ALL SELECT 'staff', staff_id, 'first_name', first_name IS NULL FROM staff
    UNION ALL SELECT 'staff', staff_id, 'last_name', last_name IS NULL FROM staff
    UNION ALL SELECT 'staff', staff_id, 'store_id', store_id IS NULL FROM staff
    UNION ALL SELECT 'staff', staff_id, 'last_update', last_update IS NULL FROM staff
    UNION ALL SELECT 'address', address_id, 'address_id', address_id IS NULL FROM address
    UNION ALL SELECT 'address', address_id, 'address', address IS NULL FROM address
    UNION ALL SELECT 'address', address_id, 'district', district IS NULL FROM address
    UNION ALL SELECT 'address', address_id, 'city_id', city_id IS NULL FROM address
    UNION ALL SELECT 'city', city_id, 'city_id', city_id IS NULL FROM city
    UNION ALL SELECT 'city', city_id, 'city', city IS NULL FROM city
    UNION ALL SELECT 'store', store_id, 'store_id', store_id IS NULL FROM store
    UNION ALL SELECT 'store', store_id, 'address_id', address_id IS NULL FROM store
)
SELECT table_name, CAST(row_id AS BIGINT) AS row_id, column_name FROM checks WHERE missing
