WITH classified AS (
    SELECT snapshot_date, lower(name) AS column_name, trim(value, ' ') AS bare,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN regexp_full_match(bare, '[+-]?[0-9]+') AND TRY_CAST(bare AS INTEGER) IS NOT NULL
                THEN 'int'
            WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN 'number'
            WHEN regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND year(TRY_CAST(bare AS DATE)) >= 1 THEN 'date'
            ELSE 'text'
        END AS class
    FROM bronze UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE snapshot_date)))
)
SELECT snapshot_date, column_name,
    count(*) FILTER (class = 'null') AS null_count,
    count(*) FILTER (class = 'int') AS int_count,
    count(*) FILTER (class = 'number') AS number_count,
    count(*) FILTER (class = 'date') AS date_count,
    count(*) FILTER (class = 'text') AS text_count,
    CASE
        WHEN bool_and(class = 'null') THEN 'string'
        WHEN bool_and(class IN ('null', 'int')) THEN 'int'
        WHEN bool_and(class IN ('null', 'int', 'number')) THEN 'double'
        WHEN bool_and(class IN ('null', 'date')) THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM classified GROUP BY snapshot_date, column_name
