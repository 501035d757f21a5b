SELECT store_id, count(*) AS copies, count(DISTINCT film_id) AS films,
       count(*) FILTER (WHERE film_id IS NULL) AS copies_without_film
FROM inventory GROUP BY store_id
