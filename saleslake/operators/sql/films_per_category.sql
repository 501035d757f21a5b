SELECT c.name, count(fc.film_id) AS film_count
FROM category c JOIN film_category fc ON c.category_id = fc.category_id
GROUP BY c.name
ORDER BY film_count DESC, c.name
