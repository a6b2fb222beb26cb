WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), true, text FROM benchmark
),
words AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts
),
widths AS (SELECT DISTINCT least(len(w), 10) AS width FROM words WHERE is_item AND len(w) > 0),
windows AS (
    SELECT doc_id, item_id, is_item, width,
        unnest(range(1, len(w) - width + 2)) AS start,
        unnest(list_transform(range(1, len(w) - width + 2), lambda i: array_to_string(w[i:i + width - 1], ' '))) AS spelled
    FROM words JOIN widths ON NOT is_item OR width = least(len(w), 10)
),
hits AS (
    SELECT own.doc_id, item.item_id, unnest(range(own.start, own.start + own.width)) AS word
    FROM windows own JOIN windows item USING (spelled)
    WHERE item.is_item AND NOT own.is_item
)
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM words LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
GROUP BY doc_id
