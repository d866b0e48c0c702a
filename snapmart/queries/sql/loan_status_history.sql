WITH loans AS (
    SELECT loan_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
        map(
            list(date_diff('month', DATE '2023-01-01', snapshot_date)),
            list(if(dpd IS NULL, '?', least(greatest(installments_missed, 0), 9)::VARCHAR))
        ) AS marks
    FROM panel GROUP BY loan_id
)
SELECT l.loan_id, Customer_ID, first_date, last_date, mob, balance, dpd,
    array_to_string(list_transform(range(24), lambda i: coalesce(marks[i], '.')), '') AS history
FROM loans AS l JOIN panel AS p ON p.loan_id = l.loan_id AND p.snapshot_date = last_date
