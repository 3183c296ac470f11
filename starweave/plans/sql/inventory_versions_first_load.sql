-- Versioned inventory dimension after a first load: one version per copy with a film.
WITH inv AS (
    SELECT CAST(row_number() OVER (ORDER BY i.inventory_id) AS BIGINT) AS inventory_pk,
           i.inventory_id, i.film_id, f.title, f.rental_duration, f.rental_rate, f.length, f.rating,
           TIMESTAMP '1900-01-01 00:00:00' AS effective_date_from,
           coalesce(i.deleted, TIMESTAMP '9999-01-01 00:00:00') AS effective_date_to,
           TRUE AS is_active
    FROM inventory i JOIN film f ON f.film_id = i.film_id)
SELECT * FROM inv
