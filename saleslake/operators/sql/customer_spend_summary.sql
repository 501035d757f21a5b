WITH cur AS (
  SELECT * FROM payment
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
),
r AS (SELECT customer_id, count(DISTINCT rental_id) AS rentals, max(rental_date) AS last_rental FROM rental GROUP BY 1),
p AS (SELECT customer_id, sum(amount) AS spend, count(amount) AS payments FROM cur GROUP BY 1)
SELECT coalesce(r.customer_id, p.customer_id) AS customer_id, coalesce(r.rentals, 0) AS rentals, r.last_rental,
       CAST(coalesce(p.spend, 0) AS DECIMAL(15, 2)) AS spend, coalesce(p.payments, 0) AS payments
FROM r FULL OUTER JOIN p ON r.customer_id = p.customer_id
