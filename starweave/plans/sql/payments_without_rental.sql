SELECT p.payment_id AS child_id, p.rental_id AS ref_value
FROM payment p
WHERE p.rental_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
