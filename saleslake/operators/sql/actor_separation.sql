WITH RECURSIVE fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
link AS (SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM fa a JOIN fa b ON a.film_id = b.film_id),
n AS (SELECT count(DISTINCT actor_id) + 1 AS n FROM film_actor),
walk(actor_id, hops) AS (
  SELECT CAST(1 AS BIGINT), 0
  UNION
  SELECT l.dst, w.hops + 1 FROM walk w JOIN link l ON l.src = w.actor_id, n WHERE w.hops < n.n
)
SELECT actor_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY actor_id
