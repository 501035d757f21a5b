WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '2023-10-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS ds
),
per AS (
  SELECT ds, lower(arg_max_null(state, (started_at, run_id))) AS latest,
         bool_or(lower(state) = 'success') AS any_success,
         coalesce(bool_or(lower(state) = 'success' AND failed_pages = 0), false) AS done
  FROM pipeline_runs GROUP BY ds
)
SELECT d.ds,
       CASE WHEN p.ds IS NULL THEN 'never_run' WHEN p.latest = 'running' THEN 'running'
            WHEN NOT p.any_success THEN 'failed' ELSE 'incomplete' END AS reason
FROM days d LEFT JOIN per p ON p.ds = d.ds
WHERE p.ds IS NULL OR NOT p.done
