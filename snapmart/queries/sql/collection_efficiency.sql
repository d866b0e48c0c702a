WITH claims AS (
    SELECT b.snapshot_date, coalesce(a.bucket, 'new') AS opening_bucket, b.paid_amt::DOUBLE AS paid,
        greatest(b.due_amt::DOUBLE + coalesce(a.overdue_amt, 0), 0) AS claim
    FROM panel AS b
    LEFT JOIN bucketed AS a ON a.loan_id = b.loan_id AND a.next_date = b.snapshot_date
)
SELECT snapshot_date, opening_bucket, count(*) AS loan_count, sum(claim) AS claimed,
    sum(least(greatest(paid, 0), claim)) AS collected, collected / nullif(claimed, 0) AS efficiency
FROM claims GROUP BY snapshot_date, opening_bucket
