-- Current staff dimension: every located staff member, deleted ones included.
WITH stf AS (
    SELECT CAST(row_number() OVER (ORDER BY s.staff_id) AS BIGINT) AS staff_pk,
           s.staff_id, s.first_name, s.last_name, a.address, a.district, c.city AS city_name
    FROM staff s
    JOIN store st ON st.store_id = s.store_id
    JOIN address a ON a.address_id = st.address_id
    JOIN city c ON c.city_id = a.city_id)
SELECT * FROM stf
