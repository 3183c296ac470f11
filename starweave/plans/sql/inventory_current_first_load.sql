-- Current inventory dimension after a first load: live copies with a film.
WITH inv AS (
    SELECT CAST(row_number() OVER (ORDER BY i.inventory_id) AS BIGINT) AS inventory_pk,
           i.inventory_id, i.film_id, f.title, f.rental_duration, f.rental_rate, f.length, f.rating
    FROM inventory i JOIN film f ON f.film_id = i.film_id
    WHERE i.deleted IS NULL)
SELECT * FROM inv
