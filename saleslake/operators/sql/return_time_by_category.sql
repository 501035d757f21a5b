WITH dr AS (SELECT DISTINCT rental_id, rental_date, inventory_id, customer_id, return_date FROM rental), dfc AS (SELECT DISTINCT film_id, category_id FROM film_category)
SELECT c.name, count(*) AS returned,
       avg((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3600000000.0) AS mean_hours,
       max((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3600000000.0) AS max_hours
FROM dr r
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN dfc ON dfc.film_id = i.film_id
JOIN category c ON c.category_id = dfc.category_id
WHERE r.return_date IS NOT NULL AND r.return_date >= r.rental_date
GROUP BY c.name
