WITH sides AS (
    SELECT snapshot_date, loan_id, raw.origin = 'source' AS is_stored,
        (
            Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
            overdue_amt, balance
        ) AS content
    FROM typed
    WHERE raw.origin <> 'correction' AND loan_id IS NOT NULL
        AND snapshot_date IN (SELECT snapshot_date FROM checked_deliveries WHERE is_latest)
),
one_sided AS (
    SELECT snapshot_date, loan_id FROM sides
    GROUP BY snapshot_date, loan_id, content HAVING count(DISTINCT is_stored) = 1
)
SELECT snapshot_date, loan_id,
    CASE
        WHEN bool_and(is_stored) THEN 'removed' WHEN bool_or(is_stored) THEN 'changed' ELSE 'added'
    END AS change_kind,
    count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS delivered_rows
FROM sides SEMI JOIN one_sided USING (snapshot_date, loan_id)
GROUP BY snapshot_date, loan_id
