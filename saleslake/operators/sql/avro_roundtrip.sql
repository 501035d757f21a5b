WITH laid AS (
  SELECT file_path, ds, content, ls,
    CASE WHEN regexp_full_match(content, '\s*') THEN 'empty'
         WHEN CASE WHEN json_valid(content) THEN json_type(content) END = 'ARRAY' THEN 'array'
         WHEN len(ls) > 0 AND list_bool_and(list_transform(ls, lambda x: json_valid(x))) THEN 'lines'
         ELSE 'unreadable' END AS layout
  FROM (
    SELECT file_path, ds, content,
           list_filter(string_split(content, chr(10)), lambda x: NOT regexp_full_match(x, '\s*')) AS ls
    FROM raw_files
  )
),
frecs AS (
  SELECT file_path, ds, unnest(l) AS e, unnest(generate_series(0, len(l) - 1)) AS pos
  FROM (
    SELECT file_path, ds,
      CASE layout WHEN 'array' THEN from_json(content::JSON, '["JSON"]')
                  ELSE list_transform(ls, lambda x: x::JSON) END AS l
    FROM laid WHERE layout IN ('array', 'lines')
  )
),
judged AS (
  SELECT ds, e,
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
  FROM frecs
),
staged AS (
  SELECT ds, json_extract_string(e, '$.client') AS client, json_extract_string(e, '$.purchase_date') AS purchase_date,
         json_extract_string(e, '$.product') AS product, price_value AS price
  FROM judged WHERE reason IS NULL
)
SELECT ds, client, purchase_date, product, price FROM staged
