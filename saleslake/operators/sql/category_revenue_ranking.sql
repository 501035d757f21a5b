SELECT c.name, CAST(sum(p.amount) AS DECIMAL(15, 2)) AS payments_cost, count(p.amount) AS payments_count
FROM category c
JOIN film_category fc ON c.category_id = fc.category_id
JOIN inventory i ON i.film_id = fc.film_id
JOIN rental r ON r.inventory_id = i.inventory_id
JOIN payment p ON p.rental_id = r.rental_id
GROUP BY c.name
ORDER BY payments_cost DESC NULLS LAST, c.name
