-- Inventory edits committed after a logged run had passed their stamp.
WITH runs AS (SELECT DISTINCT update_dt AS t FROM load_log WHERE table_name = 'staging.inventory'),
e AS (
    SELECT DISTINCT edit_id, inventory_id, op,
           CASE WHEN deleted IS NULL OR last_update >= deleted THEN last_update ELSE deleted END AS stamp,
           committed_at
    FROM inventory_edits
),
w AS (
    SELECT e.*, (SELECT max(t) FROM runs WHERE runs.t < e.committed_at) AS watermark
    FROM e WHERE e.committed_at <= (SELECT max(t) FROM runs)
)
SELECT edit_id, inventory_id, op, stamp, committed_at, watermark
FROM w WHERE watermark IS NOT NULL AND stamp < watermark
