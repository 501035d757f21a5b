SELECT 'film_actor' AS bridge, actor_id AS left_id, film_id AS right_id, count(*) AS copies,
       (actor_id NOT IN (SELECT actor_id FROM actor) OR film_id NOT IN (SELECT film_id FROM film)) AS orphan
FROM film_actor GROUP BY actor_id, film_id
HAVING count(*) > 1 OR actor_id NOT IN (SELECT actor_id FROM actor) OR film_id NOT IN (SELECT film_id FROM film)
UNION ALL
SELECT 'film_category', film_id, CAST(category_id AS BIGINT), count(*),
       (film_id NOT IN (SELECT film_id FROM film) OR category_id NOT IN (SELECT category_id FROM category))
FROM film_category GROUP BY film_id, category_id
HAVING count(*) > 1 OR film_id NOT IN (SELECT film_id FROM film) OR category_id NOT IN (SELECT category_id FROM category)
