WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, width,
        unnest(range(1, len(words) - width + 2)) AS place,
        unnest([
            array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS passage
    FROM split JOIN widths ON item_id IS NULL OR width = least(len(words), 10)
), hits AS (
    SELECT found.doc_id, item.item_id::VARCHAR AS item,
        unnest(range(found.place, found.place + found.width)) AS place
    FROM windows AS found JOIN windows AS item USING (passage)
    WHERE found.doc_id IS NOT NULL AND item.item_id IS NOT NULL
)
SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
