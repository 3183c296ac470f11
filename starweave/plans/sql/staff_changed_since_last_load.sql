WITH w AS (
    SELECT coalesce(max(update_dt), TIMESTAMP '1900-01-01 00:00:00') AS since
    FROM load_log WHERE table_name = 'staging.staff'
)
SELECT s.staff_id, s.first_name, s.last_name, s.store_id, s.deleted, s.last_update
FROM staff s, w
WHERE s.last_update >= w.since OR s.deleted >= w.since
