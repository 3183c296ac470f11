-- Each payment with the store of its staff member's edit in force at payment time.
WITH e AS (
    SELECT DISTINCT edit_id, staff_id, store_id, deleted,
           CASE WHEN deleted IS NULL OR last_update >= deleted THEN last_update ELSE deleted END AS stamp
    FROM staff_edits
),
p AS (SELECT row_number() OVER () AS rid, payment_id, staff_id, payment_date FROM payment),
c AS (
    SELECT p.payment_id, p.staff_id, e.edit_id, e.store_id, e.deleted,
           row_number() OVER (PARTITION BY p.rid ORDER BY e.stamp DESC, e.edit_id DESC) AS rn
    FROM p LEFT JOIN e ON e.staff_id = p.staff_id AND e.stamp <= p.payment_date
)
SELECT payment_id, staff_id, edit_id, store_id,
       CASE WHEN edit_id IS NULL THEN NULL ELSE deleted IS NOT NULL END AS staff_deleted
FROM c WHERE rn = 1
