SELECT a.first_name, a.last_name, count(r.rental_id) AS rental_count
FROM actor a
JOIN film_actor fa ON a.actor_id = fa.actor_id
JOIN inventory i ON i.film_id = fa.film_id
JOIN rental r ON r.inventory_id = i.inventory_id
GROUP BY a.first_name, a.last_name
ORDER BY rental_count DESC, a.first_name, a.last_name
