WITH w AS (
    SELECT coalesce(max(update_dt), TIMESTAMP '1900-01-01 00:00:00') AS since
    FROM load_log WHERE table_name = 'staging.inventory'
)
SELECT i.inventory_id, i.film_id, i.store_id, i.last_update, i.deleted
FROM inventory i, w
WHERE i.last_update >= w.since OR i.deleted >= w.since
