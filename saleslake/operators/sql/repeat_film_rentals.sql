WITH dr AS (SELECT DISTINCT rental_id, rental_date, inventory_id, customer_id, return_date FROM rental)
SELECT r.customer_id, i.film_id, count(DISTINCT r.rental_id) AS times,
       min(r.rental_date) AS first_rental, max(r.rental_date) AS last_rental
FROM dr r JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE i.film_id IS NOT NULL
GROUP BY r.customer_id, i.film_id
HAVING count(DISTINCT r.rental_id) >= 2
