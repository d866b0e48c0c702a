WITH states AS (
    SELECT loan_id, snapshot_date, NULL::TIMESTAMP AS valid_from, max(label) AS label
    FROM label_store WHERE loan_id IS NOT NULL GROUP BY loan_id, snapshot_date
    UNION ALL
    SELECT loan_id, snapshot_date, changed_at,
        CASE WHEN op = 'upsert' AND mob = 6 THEN coalesce(dpd >= 30, false)::INTEGER END
    FROM valid_corrections
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, snapshot_date, changed_at ORDER BY correction_id DESC
    ) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY label IS DISTINCT FROM lag(label) OVER (
        PARTITION BY loan_id, snapshot_date ORDER BY valid_from NULLS FIRST
    )
)
SELECT loan_id, snapshot_date, (count(label) OVER in_time)::INTEGER AS version_no, label,
    valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY loan_id, snapshot_date ORDER BY valid_from NULLS FIRST)
QUALIFY label IS NOT NULL
