WITH fees AS (
    SELECT line_id, branch_code, has_late_fee,
        TRY_CAST(
            regexp_extract(late_fee, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1)
            AS DOUBLE
        ) AS fee
    FROM delivered
)
SELECT line_id, loan_id, snapshot_date, mob, dpd, product, branch_code,
    CASE WHEN isfinite(fee) THEN fee WHEN has_late_fee THEN 0 END AS late_fee
FROM derived JOIN fees ON derived.raw.line_id = fees.line_id
