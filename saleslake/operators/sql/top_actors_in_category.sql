SELECT a.first_name, a.last_name, count(fa.film_id) AS film_count
FROM actor a
JOIN film_actor fa ON a.actor_id = fa.actor_id
JOIN film_category fc ON fc.film_id = fa.film_id
JOIN category c ON c.category_id = fc.category_id
WHERE c.name = 'Children'
GROUP BY a.first_name, a.last_name
ORDER BY film_count DESC, a.first_name, a.last_name
LIMIT 3
