WITH d AS (
  SELECT CAST(rental_date AT TIME ZONE 'UTC' AS DATE) AS rental_day, count(DISTINCT rental_id) AS rentals
  FROM rental GROUP BY 1
),
span AS (
  SELECT CAST(unnest(generate_series(min(rental_day), max(rental_day), INTERVAL 1 DAY)) AS DATE) AS rental_day FROM d
)
SELECT s.rental_day, coalesce(d.rentals, 0) AS rentals,
       sum(coalesce(d.rentals, 0)) OVER (ORDER BY s.rental_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d
FROM span s LEFT JOIN d ON d.rental_day = s.rental_day
