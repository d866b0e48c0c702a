WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
lengths AS (SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0),
runs AS (
    SELECT row_no, is_item, id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest(list_transform(
            range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' ')
        )) AS run
    FROM texts JOIN lengths ON NOT is_item OR n = least(len(words), 10)
),
hit_words AS (
    SELECT doc.row_no, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.n)) AS word
    FROM runs AS doc JOIN runs AS item ON doc.run = item.run AND item.is_item AND NOT doc.is_item
),
hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
