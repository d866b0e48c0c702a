WITH RECURSIVE
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT row_no,
        unnest(list_transform(
            range(1, greatest(len(words) - 2, 1) + 1),
            lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])
        )) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no),
shared AS (
    SELECT a.row_no, b.row_no AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.row_no, other
    FROM shared JOIN sizes AS a USING (row_no) JOIN sizes AS b ON b.row_no = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)
),
reached AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.row_no = texts.row_no) AS component_id
FROM texts LEFT JOIN sizes USING (row_no)
