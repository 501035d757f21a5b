WITH cur AS (
  SELECT * FROM payment
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
), dr AS (SELECT DISTINCT rental_id, rental_date, inventory_id, customer_id, return_date FROM rental), dfc AS (SELECT DISTINCT film_id, category_id FROM film_category),
monthly AS (
  SELECT c.name, CAST(date_trunc('month', p.payment_date AT TIME ZONE 'UTC') AS DATE) AS pay_month,
         CAST(sum(p.amount) AS DECIMAL(15, 2)) AS revenue, count(p.amount) AS payments
  FROM cur p
  JOIN dr r ON p.rental_id = r.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN dfc ON dfc.film_id = i.film_id
  JOIN category c ON c.category_id = dfc.category_id
  WHERE p.amount IS NOT NULL
  GROUP BY 1, 2
)
SELECT name, pay_month, revenue,
       CAST(rank() OVER (PARTITION BY pay_month ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER (PARTITION BY pay_month) AS share
FROM monthly
