SELECT loan_id, count(*) FILTER (mob = 6) AS label_rows, min(mob) AS min_mob, max(mob) AS max_mob,
    CASE
        WHEN count(DISTINCT coalesce(dpd >= 30, false)) FILTER (mob = 6) = 2 THEN 'conflicting'
        WHEN label_rows > 1 THEN 'repeated'
        WHEN label_rows = 1 THEN 'labelled'
        WHEN min_mob > 6 THEN 'seen_too_late'
        WHEN max_mob > 6 THEN 'month_missing'
        WHEN max(snapshot_date) = DATE '2024-12-01' THEN 'too_young'
        ELSE 'left_early'
    END AS status
FROM silver WHERE loan_id IS NOT NULL GROUP BY loan_id
