WITH months AS (
    SELECT *, max(dpd) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS worst_dpd FROM panel
)
SELECT date_trunc('month', loan_start_date)::DATE AS vintage, mob, count(*) AS loan_months,
    count(*) FILTER (dpd >= 30) AS bad_count, count(*) FILTER (worst_dpd >= 30) AS ever_bad_count,
    bad_count / loan_months AS bad_rate, ever_bad_count / loan_months AS ever_bad_rate
FROM months WHERE loan_start_date IS NOT NULL GROUP BY vintage, mob
