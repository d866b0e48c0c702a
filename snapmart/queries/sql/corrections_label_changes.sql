WITH earlier AS (
    SELECT loan_id, snapshot_date, max(label) AS old_label FROM label_store GROUP BY ALL
),
later AS (
    SELECT loan_id, snapshot_date, max(coalesce(dpd >= 30, false)::INTEGER) AS new_label
    FROM corrected_silver WHERE mob = 6 GROUP BY ALL
)
SELECT loan_id, snapshot_date, old_label, new_label,
    CASE
        WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed' ELSE 'flipped'
    END AS change_kind,
    correction_id
FROM earlier
FULL JOIN later USING (loan_id, snapshot_date)
LEFT JOIN winners USING (loan_id, snapshot_date)
WHERE loan_id IS NOT NULL AND old_label IS DISTINCT FROM new_label
