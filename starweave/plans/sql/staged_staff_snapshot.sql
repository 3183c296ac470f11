SELECT staff_id, first_name, last_name, store_id FROM staff
