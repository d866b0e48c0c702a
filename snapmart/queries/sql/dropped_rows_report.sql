SELECT coalesce(raw.snapshot_date, '') AS raw_date,
    CASE
        WHEN raw.snapshot_date IS NULL THEN 'missing'
        WHEN snapshot_date IS NULL THEN 'unreadable'
        WHEN snapshot_date < DATE '2023-01-01' THEN 'before_range'
        WHEN snapshot_date > DATE '2024-12-01' THEN 'after_range'
        ELSE 'off_cycle'
    END AS reason,
    count(*) AS row_count,
    count(DISTINCT loan_id) AS loan_count
FROM typed ANTI JOIN spine USING (snapshot_date)
WHERE raw.origin = 'source'
GROUP BY ALL
