WITH r AS (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental),
ends AS (
  SELECT inventory_id, rental_date AS s,
         CASE WHEN return_date IS NOT NULL THEN return_date
              ELSE coalesce(min(rental_date) OVER (PARTITION BY inventory_id ORDER BY rental_date GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
                            TIMESTAMPTZ '2024-01-01 00:00:00+00') END AS e
  FROM r
),
held AS (
  SELECT i.store_id, i.film_id, inventory_id, s, least(e, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS e
  FROM ends JOIN inventory i USING (inventory_id)
  WHERE i.film_id IS NOT NULL AND e > s AND s < TIMESTAMPTZ '2024-01-01 00:00:00+00'
),
points AS (SELECT store_id, film_id, s AS p FROM held UNION SELECT store_id, film_id, e FROM held),
spans AS (SELECT *, lead(p) OVER (PARTITION BY store_id, film_id ORDER BY p) AS q FROM points),
stock AS (SELECT store_id, film_id, count(*) AS copies FROM inventory WHERE film_id IS NOT NULL GROUP BY ALL),
state AS (
  SELECT x.store_id, x.film_id, x.p, x.q, k.copies, count(DISTINCT h.inventory_id) AS n
  FROM spans x
  JOIN stock k ON k.store_id = x.store_id AND k.film_id = x.film_id
  LEFT JOIN held h ON h.store_id = x.store_id AND h.film_id = x.film_id AND h.s <= x.p AND h.e > x.p
  WHERE x.q IS NOT NULL GROUP BY ALL
),
runs AS (SELECT *, n = copies AND coalesce(lag(n) OVER (PARTITION BY store_id, film_id ORDER BY p), 0) < copies AS begins FROM state)
SELECT store_id, film_id, copies, count(*) FILTER (begins) AS stockouts,
       CAST(sum(epoch_us(q) - epoch_us(p)) // 1000000 AS BIGINT) AS seconds_out
FROM runs WHERE n = copies GROUP BY store_id, film_id, copies
