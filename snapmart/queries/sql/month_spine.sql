WITH bounds AS (
    SELECT request_id,
        TRY_CAST(
            regexp_extract(COLUMNS('_date'), '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE
        )
    FROM backfill_requests
)
SELECT request_id,
    unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))::DATE
        AS snapshot_date
FROM bounds WHERE year(start_date) >= 1
