-- Versioned staff dimension after a first load: one version per located staff member.
WITH stf AS (
    SELECT CAST(row_number() OVER (ORDER BY s.staff_id) AS BIGINT) AS staff_pk,
           s.staff_id, s.first_name, s.last_name, a.address, a.district, c.city AS city_name,
           TIMESTAMP '1900-01-01 00:00:00' AS effective_date_from,
           coalesce(s.deleted, TIMESTAMP '9999-01-01 00:00:00') AS effective_date_to,
           TRUE AS is_active
    FROM staff s
    JOIN store st ON st.store_id = s.store_id
    JOIN address a ON a.address_id = st.address_id
    JOIN city c ON c.city_id = a.city_id)
SELECT * FROM stf
