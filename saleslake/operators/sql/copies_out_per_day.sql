WITH r AS (
  SELECT DISTINCT rental_id, rental_date AT TIME ZONE 'UTC' AS rd, return_date AT TIME ZONE 'UTC' AS rt
  FROM rental WHERE return_date IS NULL OR return_date >= rental_date
),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-10-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS on_day)
SELECT d.on_day,
       (SELECT count(DISTINCT rental_id) FROM r WHERE r.rd < d.on_day + INTERVAL 1 DAY
          AND (r.rt IS NULL OR r.rt >= d.on_day + INTERVAL 1 DAY)) AS copies_out,
       (SELECT count(DISTINCT rental_id) FROM r WHERE CAST(r.rd AS DATE) = d.on_day) AS started
FROM days d
