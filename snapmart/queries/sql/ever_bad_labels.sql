WITH label_months AS (
    SELECT * FROM panel WHERE mob = 6
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) = 1
)
SELECT l.loan_id, l.Customer_ID, l.snapshot_date, count(*)::INTEGER AS months_seen,
    max(p.dpd) AS max_dpd, coalesce(max(p.dpd) >= 30, false)::INTEGER AS label,
    coalesce(l.dpd >= 30, false)::INTEGER AS point_label
FROM label_months AS l
JOIN panel AS p ON p.loan_id = l.loan_id AND p.snapshot_date <= l.snapshot_date
GROUP BY ALL
