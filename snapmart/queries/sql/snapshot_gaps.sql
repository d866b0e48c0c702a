SELECT loan_id,
    (snapshot_date + INTERVAL 1 MONTH)::DATE AS gap_start,
    (lead(snapshot_date) OVER history - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', snapshot_date, lead(snapshot_date) OVER history) - 1)::INTEGER
        AS months_missing,
    mob < 6 AND lead(mob) OVER history > 6 AS hides_label
FROM panel
WINDOW history AS (PARTITION BY loan_id ORDER BY snapshot_date)
QUALIFY months_missing > 0
