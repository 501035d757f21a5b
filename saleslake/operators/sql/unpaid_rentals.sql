SELECT DISTINCT r.rental_id, r.rental_date, r.inventory_id, r.customer_id
FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
