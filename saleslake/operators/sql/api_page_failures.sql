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
SELECT ds, page, status,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status <> 200 THEN 'http_error'
            WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
            ELSE 'not_array' END AS reason
FROM judged WHERE NOT good
