SELECT snapshot_date, from_bucket, to_bucket, count(*) AS loan_count,
    sum(balance::DOUBLE) AS balance_sum,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_bucket) AS roll_rate
FROM moves GROUP BY snapshot_date, from_bucket, to_bucket
