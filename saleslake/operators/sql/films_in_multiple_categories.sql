WITH dfc AS (SELECT DISTINCT film_id, category_id FROM film_category),
pairs AS (SELECT dfc.film_id, dfc.category_id, c.name FROM dfc JOIN category c ON c.category_id = dfc.category_id)
SELECT p.film_id, f.title, count(*) AS categories, list_sort(list(p.name)) AS names
FROM pairs p LEFT JOIN film f ON f.film_id = p.film_id
GROUP BY p.film_id, f.title
HAVING count(*) >= 2
