WITH latest AS (
  SELECT ds, page, status, body, fetched_at,
         count(DISTINCT fetched_at) OVER (PARTITION BY ds, page) AS attempts
  FROM sales_pages
  QUALIFY row_number() OVER (PARTITION BY ds, page ORDER BY fetched_at DESC) = 1
),
judged AS (
  SELECT *, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false) AS good
  FROM latest
)
SELECT ds, count(*) AS pages, count(*) FILTER (WHERE good) AS good_pages, count(*) FILTER (WHERE NOT good) AS failed_pages,
       count(*) FILTER (WHERE attempts > 1) AS retried_pages,
       coalesce(sum(CASE WHEN good THEN json_array_length(body) END), 0) AS records
FROM judged GROUP BY ds
