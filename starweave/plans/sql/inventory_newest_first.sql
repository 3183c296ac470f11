SELECT inventory_id, film_id, store_id, last_update, deleted
FROM inventory ORDER BY last_update DESC NULLS FIRST, inventory_id
