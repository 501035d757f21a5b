WITH n AS (SELECT inventory_id, count(DISTINCT rental_id) AS rentals FROM rental GROUP BY 1),
total AS (
  SELECT count(DISTINCT rental_id) AS t FROM rental r
  WHERE EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
)
SELECT i.inventory_id, i.film_id, i.store_id, coalesce(n.rentals, 0) AS rentals,
       coalesce(n.rentals, 0) / total.t AS share
FROM inventory i LEFT JOIN n ON n.inventory_id = i.inventory_id CROSS JOIN total
