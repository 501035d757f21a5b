WITH resp AS (
  SELECT DISTINCT ON (ds, page, fetched_at) ds, page, fetched_at, status, body FROM sales_pages
),
judged AS (
  SELECT *, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false) AS good
  FROM resp
),
recs AS (
  SELECT ds, page, fetched_at, unnest(l) AS e
  FROM (SELECT ds, page, fetched_at, from_json(body::JSON, '["JSON"]') AS l FROM judged WHERE good)
),
conformed AS (
  SELECT ds, page, fetched_at, e,
    CASE
      WHEN coalesce(json_type(e), 'NULL') <> 'OBJECT' THEN 'not_object'
      WHEN json_extract(e, '$.client') IS NULL THEN 'missing:client'
      WHEN json_type(e, '$.client') = 'NULL' THEN 'null:client'
      WHEN json_type(e, '$.client') <> 'VARCHAR' THEN 'type:client'
      WHEN json_extract(e, '$.purchase_date') IS NULL THEN 'missing:purchase_date'
      WHEN json_type(e, '$.purchase_date') = 'NULL' THEN 'null:purchase_date'
      WHEN json_type(e, '$.purchase_date') <> 'VARCHAR' THEN 'type:purchase_date'
      WHEN json_extract(e, '$.product') IS NULL THEN 'missing:product'
      WHEN json_type(e, '$.product') = 'NULL' THEN 'null:product'
      WHEN json_type(e, '$.product') <> 'VARCHAR' THEN 'type:product'
      WHEN json_extract(e, '$.price') IS NULL THEN 'missing:price'
      WHEN json_type(e, '$.price') = 'NULL' THEN 'null:price'
      WHEN json_type(e, '$.price') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type:price'
      WHEN NOT (regexp_full_match(json_extract(e, '$.price')::VARCHAR, '-?[0-9]+(\.0*)?') OR (regexp_matches(json_extract(e, '$.price')::VARCHAR, '[eE]') AND TRY_CAST(json_extract(e, '$.price')::VARCHAR AS DOUBLE) = round(TRY_CAST(json_extract(e, '$.price')::VARCHAR AS DOUBLE)))) THEN 'type:price'
      WHEN (CASE WHEN regexp_matches(json_extract(e, '$.price')::VARCHAR, '[eE]') THEN CASE WHEN TRY_CAST(json_extract(e, '$.price')::VARCHAR AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(json_extract(e, '$.price')::VARCHAR AS DOUBLE) < 9223372036854775808.0 THEN CAST(TRY_CAST(json_extract(e, '$.price')::VARCHAR AS DOUBLE) AS BIGINT) END ELSE TRY_CAST(regexp_extract(json_extract(e, '$.price')::VARCHAR, '^-?[0-9]+') AS BIGINT) END) IS NULL THEN 'range:price'
    END AS reason,
    (CASE WHEN regexp_matches(json_extract(e, '$.price')::VARCHAR, '[eE]') THEN CASE WHEN TRY_CAST(json_extract(e, '$.price')::VARCHAR AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(json_extract(e, '$.price')::VARCHAR AS DOUBLE) < 9223372036854775808.0 THEN CAST(TRY_CAST(json_extract(e, '$.price')::VARCHAR AS DOUBLE) AS BIGINT) END ELSE TRY_CAST(regexp_extract(json_extract(e, '$.price')::VARCHAR, '^-?[0-9]+') AS BIGINT) END) AS price_value
  FROM recs
),
contrib AS (
  SELECT j.ds, j.page, j.fetched_at,
         count(c.e) FILTER (WHERE c.reason IS NULL) AS sales,
         coalesce(sum(c.price_value) FILTER (WHERE c.reason IS NULL), 0) AS total,
         list_sort(list(concat_ws(chr(31), json_extract_string(c.e, '$.client'), json_extract_string(c.e, '$.purchase_date'),
                                  json_extract_string(c.e, '$.product'), c.price_value)) FILTER (WHERE c.e IS NOT NULL AND c.reason IS NULL)) AS content
  FROM judged j LEFT JOIN conformed c ON c.ds = j.ds AND c.page = j.page AND c.fetched_at = j.fetched_at
  GROUP BY j.ds, j.page, j.fetched_at
),
per_page AS (
  SELECT ds, page, count(*) AS attempts,
         arg_min(sales, fetched_at) AS first_sales, arg_min(total, fetched_at) AS first_total,
         arg_max(sales, fetched_at) AS last_sales, arg_max(total, fetched_at) AS last_total,
         arg_min(coalesce(content, []), fetched_at) AS first_content, arg_max(coalesce(content, []), fetched_at) AS last_content
  FROM contrib GROUP BY ds, page
)
SELECT ds, count(*) AS refetched_pages,
       count(*) FILTER (WHERE first_content <> last_content) AS changed_pages,
       sum(last_sales - first_sales) AS sales_delta, sum(last_total - first_total) AS price_delta
FROM per_page WHERE attempts > 1 GROUP BY ds
