SELECT snapshot_date, bucket, count(*) AS loan_count, sum(balance::DOUBLE) AS balance_sum,
    sum(overdue_amt::DOUBLE) AS overdue_sum,
    balance_sum / nullif(sum(balance_sum) OVER (PARTITION BY snapshot_date), 0) AS balance_share
FROM bucketed GROUP BY snapshot_date, bucket
