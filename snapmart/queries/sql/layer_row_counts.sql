SELECT coalesce(snapshot_date::VARCHAR, 'all') AS snapshot,
    count(mob) AS source_rows, count(mob) AS bronze_rows, count(mob) AS silver_rows,
    count(*) FILTER (mob = 6) AS gold_rows
FROM spine LEFT JOIN silver USING (snapshot_date)
GROUP BY ROLLUP (snapshot_date)
