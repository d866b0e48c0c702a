WITH borrowers AS (
    SELECT snapshot_date, Customer_ID, count(*) AS loan_count,
        sum(overdue_amt::DOUBLE) AS overdue_sum
    FROM panel WHERE overdue_amt > 0 AND Customer_ID IS NOT NULL GROUP BY ALL
)
SELECT snapshot_date,
    (row_number() OVER (PARTITION BY snapshot_date ORDER BY overdue_sum DESC, Customer_ID))::INTEGER
        AS rank_no,
    Customer_ID, loan_count, overdue_sum,
    overdue_sum / sum(overdue_sum) OVER (PARTITION BY snapshot_date) AS overdue_share
FROM borrowers QUALIFY rank_no <= 20
