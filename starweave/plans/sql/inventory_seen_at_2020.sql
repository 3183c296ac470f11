-- Inventory as readers saw it at 2020-01-01 00:00, from the change log.
WITH visible AS (
    SELECT inventory_id, film_id, store_id, last_update, deleted,
           row_number() OVER (PARTITION BY inventory_id ORDER BY edit_id DESC) AS rn
    FROM inventory_edits
    WHERE committed_at <= TIMESTAMP '2020-01-01 00:00:00'
)
SELECT inventory_id, film_id, store_id, last_update, deleted FROM visible WHERE rn = 1
