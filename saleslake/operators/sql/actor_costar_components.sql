WITH RECURSIVE fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
link AS (SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM fa a JOIN fa b ON a.film_id = b.film_id),
nodes AS (SELECT actor_id FROM actor UNION SELECT actor_id FROM film_actor),
reach(src, dst) AS (
  SELECT actor_id, actor_id FROM nodes
  UNION
  SELECT r.src, l.dst FROM reach r JOIN link l ON r.dst = l.src
),
comp AS (SELECT src AS actor_id, min(dst) AS component FROM reach GROUP BY src)
SELECT actor_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
