WITH cur AS (
  SELECT * FROM payment
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
), dr AS (SELECT DISTINCT rental_id, rental_date, inventory_id, customer_id, return_date FROM rental),
per_film AS (
  SELECT f.film_id, f.title, count(DISTINCT r.rental_id) AS rentals,
         CAST(coalesce(sum(p.amount), 0) AS DECIMAL(15, 2)) AS revenue
  FROM film f
  JOIN inventory i ON i.film_id = f.film_id
  JOIN dr r ON r.inventory_id = i.inventory_id
  LEFT JOIN cur p ON p.rental_id = r.rental_id
  GROUP BY f.film_id, f.title
)
SELECT film_id, title, rentals, revenue, CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM per_film
