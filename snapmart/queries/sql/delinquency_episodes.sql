WITH months_in_arrears AS (
    SELECT *,
        year(snapshot_date) * 12 + month(snapshot_date)
            - row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS run
    FROM panel WHERE overdue_amt > 0
),
episodes AS (
    SELECT loan_id, (row_number() OVER (PARTITION BY loan_id ORDER BY run))::INTEGER AS episode_no,
        min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
        count(*)::INTEGER AS month_count, max(dpd) AS max_dpd, max(overdue_amt) AS max_overdue
    FROM months_in_arrears GROUP BY loan_id, run
)
SELECT e.*,
    CASE
        WHEN p.loan_id IS NOT NULL THEN 'cured'
        WHEN end_date = DATE '2024-12-01' THEN 'open'
        ELSE 'gone'
    END AS outcome
FROM episodes AS e
LEFT JOIN panel AS p ON p.loan_id = e.loan_id AND p.snapshot_date = end_date + INTERVAL 1 MONTH
