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
)
SELECT file_path, ds, layout,
       CAST(CASE layout WHEN 'array' THEN json_array_length(CASE WHEN layout = 'array' THEN content END)
                        WHEN 'lines' THEN len(ls) WHEN 'empty' THEN 0 END AS BIGINT) AS records
FROM laid
