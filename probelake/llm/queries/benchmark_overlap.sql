WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT row_number() OVER () AS text_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), numbered AS (
    SELECT text_no, is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run FROM numbered
), windows AS (
    SELECT id::VARCHAR AS item, run FROM runs WHERE is_item AND place <= greatest(n_words - 9, 1)
), starts AS (
    SELECT id, place, run[:size] AS run FROM runs, (SELECT DISTINCT len(run) AS size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, item, unnest(range(place, place + len(run))) AS place FROM starts JOIN windows USING (run)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
