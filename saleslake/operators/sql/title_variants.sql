WITH n AS (SELECT title, lower(regexp_replace(nfc_normalize(title), '^\s+|\s+$', '', 'g')) AS norm_title FROM film)
SELECT norm_title, count(DISTINCT title) AS variants, count(*) AS films
FROM n GROUP BY norm_title HAVING count(DISTINCT title) >= 2
