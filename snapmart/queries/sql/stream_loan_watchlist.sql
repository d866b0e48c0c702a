SELECT loan_id, min(snapshot_date) FILTER (dpd >= 30) AS first_bad_date,
    (count(*) FILTER (dpd >= 30))::INTEGER AS bad_months, max(snapshot_date) AS last_date,
    last(dpd ORDER BY snapshot_date) AS last_dpd,
    CASE WHEN last_dpd >= 30 THEN 'bad' WHEN last_dpd < 30 THEN 'recovered' ELSE 'unknown' END
        AS status
FROM panel GROUP BY loan_id HAVING max(dpd) >= 30
