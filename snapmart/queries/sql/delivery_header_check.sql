SELECT delivery_id, status,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(extra, ','), '') AS extra_columns,
    is_latest,
    (SELECT count(*) FROM delivery_lines AS l WHERE l.delivery_id = d.delivery_id) AS line_count
FROM checked_deliveries AS d
