SELECT inventory_id, film_id, store_id, last_update, deleted
FROM inventory
WHERE last_update >= TIMESTAMP '2022-08-06 00:00:00'
