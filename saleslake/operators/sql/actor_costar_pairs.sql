WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_films
FROM fa a JOIN fa b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY a.actor_id, b.actor_id
