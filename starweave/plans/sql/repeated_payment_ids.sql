SELECT payment_id, count(*) AS row_count
FROM payment WHERE payment_id IS NOT NULL
GROUP BY payment_id HAVING count(*) > 1
