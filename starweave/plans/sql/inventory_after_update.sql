-- Inventory with copy 1 moved to film 2 at 2023-02-01.
SELECT inventory_id,
       CASE WHEN inventory_id = 1 THEN 2 ELSE film_id END AS film_id,
       store_id,
       CASE WHEN inventory_id = 1 THEN TIMESTAMP '2023-02-01 00:00:00' ELSE last_update END AS last_update,
       deleted
FROM inventory
