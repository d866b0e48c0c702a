SELECT Customer_ID, count(DISTINCT loan_id) AS loan_count,
    count(DISTINCT loan_id) FILTER (label = 1) AS bad_loan_count, max(label) AS label,
    min(snapshot_date) FILTER (label = 1) AS first_bad_date, max(snapshot_date) AS latest_date,
    last(label ORDER BY snapshot_date, label) AS latest_label
FROM label_store WHERE loan_id IS NOT NULL AND Customer_ID IS NOT NULL
GROUP BY Customer_ID
