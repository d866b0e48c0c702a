WITH rows_by_threshold AS (
    SELECT unnest((SELECT list_distinct(list(dpd_threshold)) FROM label_definitions))
        AS dpd_threshold, mob, dpd
    FROM cohort
),
curves AS (
    SELECT dpd_threshold, mob, count(*) AS row_count,
        count(*) FILTER (dpd >= dpd_threshold) AS bad_count, bad_count / row_count AS bad_rate
    FROM rows_by_threshold GROUP BY dpd_threshold, mob
)
SELECT b.*, b.bad_rate - a.bad_rate AS rate_change
FROM curves AS b
LEFT JOIN curves AS a ON a.dpd_threshold = b.dpd_threshold AND a.mob = b.mob::BIGINT - 1
