WITH cur AS (
  SELECT * FROM payment
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
)
SELECT payment_id, rental_id, customer_id, amount,
       CASE WHEN rental_id IS NULL THEN 'no_rental_id' ELSE 'unknown_rental' END AS reason
FROM cur
WHERE rental_id IS NULL OR NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = cur.rental_id)
