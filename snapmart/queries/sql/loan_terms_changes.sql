WITH terms AS (
    SELECT loan_id, snapshot_date,
        unnest(['customer_id', 'loan_start_date', 'tenure', 'product']) AS field_name,
        unnest([Customer_ID, loan_start_date::VARCHAR, nullif(tenure, 0)::VARCHAR, product])
            AS new_value
    FROM panel
)
SELECT loan_id, field_name, snapshot_date,
    lag(snapshot_date) OVER history AS previous_date,
    lag(new_value) OVER history AS old_value,
    new_value
FROM terms WHERE new_value IS NOT NULL
WINDOW history AS (PARTITION BY loan_id, field_name ORDER BY snapshot_date)
QUALIFY old_value <> new_value
