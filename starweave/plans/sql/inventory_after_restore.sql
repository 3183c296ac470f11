-- Inventory with the deletion of copy 4582 undone at 2023-02-01.
SELECT inventory_id, film_id, store_id,
       CASE WHEN inventory_id = 4582 THEN TIMESTAMP '2023-02-01 00:00:00' ELSE last_update END AS last_update,
       CASE WHEN inventory_id = 4582 THEN NULL ELSE deleted END AS deleted
FROM inventory
