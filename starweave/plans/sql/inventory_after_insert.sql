-- Inventory with one new copy (film 1, store 1) stamped 2023-02-01.
SELECT inventory_id, film_id, store_id, last_update, deleted FROM inventory
UNION ALL
SELECT (SELECT max(inventory_id) FROM inventory) + 1, 1, 1, TIMESTAMP '2023-02-01 00:00:00',
       CAST(NULL AS TIMESTAMP)
