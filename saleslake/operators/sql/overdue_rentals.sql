WITH dr AS (SELECT DISTINCT rental_id, rental_date, inventory_id, customer_id, return_date FROM rental),
j AS (
  SELECT r.rental_id, r.customer_id, i.film_id, r.return_date,
         r.rental_date + f.rental_duration * INTERVAL 1 DAY AS due
  FROM dr r
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
)
SELECT rental_id, customer_id, film_id, due, return_date AS returned,
       CAST(floor((epoch_us(coalesce(return_date, TIMESTAMPTZ '2024-01-01 00:00:00+00')) - epoch_us(due)) / 3600000000.0) AS BIGINT) AS hours_late
FROM j
WHERE return_date > due OR (return_date IS NULL AND due < TIMESTAMPTZ '2024-01-01 00:00:00+00')
