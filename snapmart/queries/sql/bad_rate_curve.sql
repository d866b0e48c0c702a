SELECT mob, count(*) AS row_count, count(*) FILTER (dpd >= 30) AS bad_count,
    bad_count / row_count AS bad_rate
FROM cohort GROUP BY mob ORDER BY mob
