WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ds ORDER BY started_at DESC, run_id DESC) AS rn,
         count(*) OVER (PARTITION BY ds) AS runs,
         coalesce(bool_or(lower(state) = 'success' AND failed_pages = 0) OVER (PARTITION BY ds), false) AS done
  FROM pipeline_runs
)
SELECT ds, runs, run_id AS latest_run_id, lower(state) AS state, rows_written, failed_pages, done
FROM ranked WHERE rn = 1
