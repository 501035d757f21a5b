SELECT 'category' AS table_name, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category)) AS duplicate_rows, count(*) FILTER (WHERE category_id IS NULL) AS null_keys, count(*) FILTER (WHERE false) AS orphan_refs FROM category
UNION ALL
SELECT 'film' AS table_name, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film)) AS duplicate_rows, count(*) FILTER (WHERE film_id IS NULL) AS null_keys, count(*) FILTER (WHERE false) AS orphan_refs FROM film
UNION ALL
SELECT 'actor' AS table_name, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM actor)) AS duplicate_rows, count(*) FILTER (WHERE actor_id IS NULL) AS null_keys, count(*) FILTER (WHERE false) AS orphan_refs FROM actor
UNION ALL
SELECT 'film_actor' AS table_name, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_actor)) AS duplicate_rows, count(*) FILTER (WHERE actor_id IS NULL OR film_id IS NULL) AS null_keys, count(*) FILTER (WHERE (film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)) OR (actor_id IS NOT NULL AND actor_id NOT IN (SELECT actor_id FROM actor WHERE actor_id IS NOT NULL))) AS orphan_refs FROM film_actor
UNION ALL
SELECT 'film_category' AS table_name, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_category)) AS duplicate_rows, count(*) FILTER (WHERE film_id IS NULL OR category_id IS NULL) AS null_keys, count(*) FILTER (WHERE (film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)) OR (category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL))) AS orphan_refs FROM film_category
UNION ALL
SELECT 'inventory' AS table_name, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory)) AS duplicate_rows, count(*) FILTER (WHERE inventory_id IS NULL) AS null_keys, count(*) FILTER (WHERE (film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL))) AS orphan_refs FROM inventory
UNION ALL
SELECT 'rental' AS table_name, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental)) AS duplicate_rows, count(*) FILTER (WHERE rental_id IS NULL) AS null_keys, count(*) FILTER (WHERE (inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL))) AS orphan_refs FROM rental
UNION ALL
SELECT 'payment' AS table_name, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment)) AS duplicate_rows, count(*) FILTER (WHERE payment_id IS NULL) AS null_keys, count(*) FILTER (WHERE (rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental WHERE rental_id IS NOT NULL))) AS orphan_refs FROM payment
