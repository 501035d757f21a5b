WITH counts AS (
  SELECT c.name, a.first_name, a.last_name, count(fa.film_id) AS film_count
  FROM actor a
  JOIN film_actor fa ON a.actor_id = fa.actor_id
  JOIN film_category fc ON fc.film_id = fa.film_id
  JOIN category c ON c.category_id = fc.category_id
  GROUP BY c.name, a.first_name, a.last_name
)
SELECT name, first_name, last_name, film_count, CAST(place AS INTEGER) AS place
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY film_count DESC, first_name, last_name) AS place FROM counts)
WHERE place <= 3
