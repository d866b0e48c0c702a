WITH RECURSIVE shares AS (
    SELECT product, from_bucket, to_bucket,
        count(*) / sum(count(*)) OVER (PARTITION BY product, from_bucket) AS share
    FROM moves GROUP BY product, from_bucket, to_bucket
),
expected(product, horizon, bucket, loans) AS (
    SELECT product, 0, bucket, count(*)::DOUBLE
    FROM bucketed WHERE snapshot_date = DATE '2024-12-01' GROUP BY product, bucket
    UNION ALL
    SELECT e.product, horizon + 1, coalesce(to_bucket, bucket), sum(loans * coalesce(share, 1))
    FROM expected AS e
    LEFT JOIN shares AS s ON s.product IS NOT DISTINCT FROM e.product AND from_bucket = bucket
    WHERE horizon < 12
    GROUP BY ALL
),
grid AS (
    SELECT product, horizon,
        unnest(['current', '1-29', '30-59', '60-89', '90+', 'unknown', 'gone']) AS bucket
    FROM (SELECT DISTINCT product, horizon FROM expected WHERE horizon > 0)
)
SELECT g.*, coalesce(loans, 0) AS expected_loans
FROM grid AS g
LEFT JOIN expected AS e
    ON e.product IS NOT DISTINCT FROM g.product AND e.horizon = g.horizon AND e.bucket = g.bucket
