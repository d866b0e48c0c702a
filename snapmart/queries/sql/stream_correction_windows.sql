WITH in_windows AS (
    SELECT op, changed_at::DATE - unnest(range(7))::INTEGER AS window_start,
        changed_at::DATE - snapshot_date AS lag_days
    FROM valid_corrections
)
SELECT window_start, count(*) FILTER (op = 'upsert') AS upsert_count,
    count(*) FILTER (op = 'delete') AS delete_count, max(lag_days)::INTEGER AS max_lag_days
FROM in_windows GROUP BY window_start
