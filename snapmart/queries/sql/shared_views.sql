-- The layers and the panel as DuckDB views of the source tables. Every statement in this folder
-- may use them. Source rows, corrections and delivered lines are typed together, told apart by
-- `origin`.
WITH RECURSIVE
spine AS (
    SELECT month::DATE AS snapshot_date
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS months(month)
),
headers AS (
    SELECT
        d.delivery_id, d.received_at, s.snapshot_date,
        list_transform(
            string_split(coalesce(d.header_text, ''), ','),
            lambda n: translate(
                trim(n, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            )
        ) AS names,
        list_filter(names, lambda n: n <> '') AS named,
        [
            'loan_id', 'customer_id', 'loan_start_date', 'tenure', 'installment_num', 'loan_amt',
            'due_amt', 'paid_amt', 'overdue_amt', 'balance', 'snapshot_date'
        ] AS required,
        list_sort(list_filter(required, lambda n: NOT list_contains(named, n))) AS missing,
        list_sort(list_distinct(list_filter(named, lambda n: NOT list_contains(required, n))))
            AS extra,
        CASE
            WHEN s.snapshot_date IS NULL THEN 'bad_date'
            WHEN len(missing) > 0 THEN 'missing_column'
            WHEN len(list_distinct(named)) < len(named) THEN 'repeated_column'
            ELSE 'accepted'
        END AS status
    FROM snapshot_deliveries AS d
    LEFT JOIN spine AS s ON trim(d.snapshot_date, ' ') = s.snapshot_date::VARCHAR
),
checked_deliveries AS (
    SELECT *,
        status = 'accepted' AND row_number() OVER (
            PARTITION BY snapshot_date, status ORDER BY received_at DESC, delivery_id DESC
        ) = 1 AS is_latest
    FROM headers
),
split_lines AS (
    SELECT line_id, delivery_id, is_latest, snapshot_date, names,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        ) AS fields
    FROM delivery_lines JOIN checked_deliveries USING (delivery_id)
    WHERE status = 'accepted'
        AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
),
delivered AS (
    SELECT line_id, delivery_id,
        fields[list_position(names, 'loan_id')] AS loan_id,
        fields[list_position(names, 'customer_id')] AS Customer_ID,
        fields[list_position(names, 'loan_start_date')] AS loan_start_date,
        fields[list_position(names, 'tenure')] AS tenure,
        fields[list_position(names, 'installment_num')] AS installment_num,
        fields[list_position(names, 'loan_amt')] AS loan_amt,
        fields[list_position(names, 'due_amt')] AS due_amt,
        fields[list_position(names, 'paid_amt')] AS paid_amt,
        fields[list_position(names, 'overdue_amt')] AS overdue_amt,
        fields[list_position(names, 'balance')] AS balance,
        snapshot_date,
        fields[list_position(names, 'product')] AS product,
        fields[list_position(names, 'refinanced_from')] AS refinanced_from,
        fields[list_position(names, 'remark')] AS remark,
        fields[list_position(names, 'branch_code')] AS branch_code,
        fields[list_position(names, 'late_fee')] AS late_fee,
        list_contains(names, 'late_fee') AS has_late_fee,
        is_latest
    FROM split_lines
    WHERE trim(fields[list_position(names, 'snapshot_date')], ' ') = snapshot_date::VARCHAR
),
all_text AS (
    SELECT origin, correction_id, op, changed_at, line_id,
        nullif(customer_id, '') AS Customer_ID,
        nullif(COLUMNS([
            'loan_id', 'loan_start_date', 'tenure', 'installment_num', 'loan_amt', 'due_amt',
            'paid_amt', 'overdue_amt', 'balance', 'snapshot_date', 'product', 'refinanced_from',
            'remark'
        ]), '')
    FROM (
        SELECT 'source' AS origin, * FROM loan_snapshots
        UNION ALL BY NAME
        SELECT 'correction' AS origin, * FROM loan_corrections
        UNION ALL BY NAME
        SELECT 'delivery' AS origin, * REPLACE (snapshot_date::VARCHAR AS snapshot_date)
        FROM delivered WHERE is_latest
    )
),
well_formed AS (
    SELECT all_text AS raw,
        regexp_extract(
            COLUMNS(['loan_start_date', 'snapshot_date']), '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1
        ),
        regexp_extract(
            COLUMNS([
                'tenure', 'installment_num', 'loan_amt', 'due_amt', 'paid_amt', 'overdue_amt',
                'balance'
            ]),
            '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
        )
    FROM all_text
),
cast_values AS (
    SELECT raw, well_formed AS digits,
        TRY_CAST(COLUMNS(['loan_start_date', 'snapshot_date']) AS DATE),
        whole_parts[1] AS tenure, whole_parts[2] AS installment_num,
        TRY_CAST(COLUMNS(['loan_amt', 'due_amt', 'paid_amt', 'overdue_amt', 'balance']) AS REAL)
    FROM (
        SELECT *,
            list_transform(
                list_transform(
                    [tenure, installment_num],
                    lambda t: regexp_extract(
                        t, '^([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)', ['sign', 'head', 'tail', 'power']
                    )
                ),
                lambda n: TRY_CAST(
                    n.sign || '0' || rpad(
                        nullif(n.head || n.tail, ''),
                        least(
                            greatest(len(n.head) + coalesce(TRY_CAST(n.power AS DOUBLE), 0), 0),
                            len(n.head || n.tail) + 11
                        )::INTEGER,
                        '0'
                    ) AS INTEGER
                )
            ) AS whole_parts
        FROM well_formed
    ) AS well_formed
),
typed AS (
    SELECT raw, digits, raw.loan_id, raw.Customer_ID,
        CASE WHEN year(loan_start_date) >= 1 THEN loan_start_date END AS loan_start_date,
        tenure, installment_num,
        CASE WHEN isfinite(loan_amt) THEN loan_amt END AS loan_amt,
        CASE WHEN isfinite(due_amt) THEN due_amt END AS due_amt,
        CASE WHEN isfinite(paid_amt) THEN paid_amt END AS paid_amt,
        CASE WHEN isfinite(overdue_amt) THEN overdue_amt END AS overdue_amt,
        CASE WHEN isfinite(balance) THEN balance END AS balance,
        CASE WHEN year(snapshot_date) >= 1 THEN snapshot_date END AS snapshot_date,
        raw.product, raw.refinanced_from, raw.remark
    FROM cast_values
),
typed_bronze AS (
    SELECT * FROM typed SEMI JOIN spine USING (snapshot_date) WHERE raw.origin = 'source'
),
bronze AS (
    SELECT loan_id, Customer_ID, raw.loan_start_date, raw.tenure, raw.installment_num,
        raw.loan_amt, raw.due_amt, raw.paid_amt, raw.overdue_amt, raw.balance, snapshot_date,
        product, refinanced_from, remark
    FROM typed_bronze
),
filled AS (
    SELECT * REPLACE (
            coalesce(tenure, 0) AS tenure,
            coalesce(installment_num, 0) AS installment_num,
            coalesce(loan_amt, 0) AS loan_amt,
            coalesce(due_amt, 0) AS due_amt,
            coalesce(paid_amt, 0) AS paid_amt,
            coalesce(overdue_amt, 0) AS overdue_amt,
            coalesce(balance, 0) AS balance
        ),
        coalesce(installment_num, 0) AS mob,
        coalesce(TRY_CAST(ceil(overdue_amt::DOUBLE / nullif(due_amt::DOUBLE, 0)) AS INTEGER), 0)
            AS installments_missed
    FROM typed
),
derived_on_any_date AS (
    SELECT *,
        CASE
            WHEN installments_missed > 0
                AND installments_missed <= date_diff('month', DATE '0001-01-01', snapshot_date)
            THEN (snapshot_date - to_months(installments_missed))::DATE
        END AS first_missed_date,
        CASE WHEN overdue_amt > 0 THEN snapshot_date - first_missed_date ELSE 0 END::INTEGER AS dpd
    FROM filled
),
derived AS (
    SELECT * FROM derived_on_any_date SEMI JOIN spine USING (snapshot_date)
),
silver AS (
    SELECT * EXCLUDE (raw, digits) FROM derived WHERE raw.origin = 'source'
),
cohort AS (
    SELECT * FROM silver WHERE loan_start_date < DATE '2024-01-01'
),
labelled AS (
    SELECT *, coalesce(dpd >= 30, false)::INTEGER AS label FROM silver WHERE mob = 6
),
label_store AS (
    SELECT loan_id, Customer_ID, label, '30dpd_6mob' AS label_def, snapshot_date FROM labelled
),
definitions AS (
    SELECT DISTINCT dpd_threshold, mob
    FROM label_definitions WHERE dpd_threshold IS NOT NULL AND mob IS NOT NULL
),
worst_by_mob AS (
    SELECT loan_id, mob, max(dpd) AS dpd FROM cohort WHERE loan_id IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT d.dpd_threshold, d.mob, coalesce(early.dpd >= d.dpd_threshold, false) AS flagged,
        coalesce(final.dpd >= 30, false) AS ends_bad
    FROM definitions AS d
    JOIN worst_by_mob AS early ON early.mob = d.mob
    JOIN worst_by_mob AS final ON final.loan_id = early.loan_id AND final.mob = 10
),
capture AS (
    SELECT dpd_threshold, mob,
        count(*) FILTER (flagged AND ends_bad) AS true_pos,
        count(*) FILTER (flagged AND NOT ends_bad) AS false_pos,
        count(*) FILTER (NOT flagged AND ends_bad) AS false_neg,
        count(*) FILTER (NOT flagged AND NOT ends_bad) AS true_neg,
        true_pos / nullif(true_pos + false_pos, 0) AS hit_rate,
        true_pos / nullif(true_pos + false_neg, 0) AS capture_rate
    FROM definitions LEFT JOIN judged USING (dpd_threshold, mob)
    GROUP BY dpd_threshold, mob
),
valid_corrections AS (
    SELECT DISTINCT * EXCLUDE (raw, digits), raw.correction_id, raw.op, raw.changed_at
    FROM derived
    WHERE raw.origin = 'correction' AND raw.op IN ('upsert', 'delete')
        AND raw.changed_at IS NOT NULL AND loan_id IS NOT NULL
),
winners AS (
    SELECT * FROM valid_corrections
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, snapshot_date ORDER BY changed_at DESC, correction_id DESC
    ) = 1
),
corrected_silver AS (
    SELECT *, NULL::BIGINT AS correction_id
    FROM silver ANTI JOIN winners USING (loan_id, snapshot_date)
    UNION ALL
    SELECT * EXCLUDE (op, changed_at) FROM winners WHERE op = 'upsert'
),
panel AS (
    SELECT loan_id, snapshot_date,
        max(Customer_ID) AS Customer_ID, max(loan_start_date) AS loan_start_date,
        max(product) AS product, max(tenure) AS tenure, max(mob) AS mob,
        max(loan_amt) AS loan_amt, max(due_amt) AS due_amt, max(paid_amt) AS paid_amt,
        max(overdue_amt) AS overdue_amt, max(balance) AS balance,
        max(installments_missed) AS installments_missed, max(dpd) AS dpd,
        count(*) AS row_count,
        count(DISTINCT (
            Customer_ID, loan_start_date, product, tenure, mob, loan_amt, due_amt, paid_amt,
            overdue_amt, balance, installments_missed, dpd
        )) > 1 AS conflicting
    FROM silver WHERE loan_id IS NOT NULL
    GROUP BY loan_id, snapshot_date
),
bucketed AS (
    SELECT *,
        CASE
            WHEN dpd IS NULL THEN 'unknown' WHEN dpd >= 90 THEN '90+' WHEN dpd >= 60 THEN '60-89'
            WHEN dpd >= 30 THEN '30-59' WHEN dpd >= 1 THEN '1-29' ELSE 'current'
        END AS bucket,
        (snapshot_date + INTERVAL 1 MONTH)::DATE AS next_date
    FROM panel
),
moves AS (
    SELECT a.snapshot_date, a.product, a.balance, a.bucket AS from_bucket,
        coalesce(b.bucket, 'gone') AS to_bucket
    FROM bucketed AS a
    LEFT JOIN bucketed AS b ON a.loan_id = b.loan_id AND a.next_date = b.snapshot_date
    WHERE a.snapshot_date < DATE '2024-12-01'
)
