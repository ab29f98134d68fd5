WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents)
), item_places AS (
    SELECT id, words, least(len(words), 10) AS width, unnest(range(1, len(words) - width + 2)) AS place
    FROM texts
    WHERE is_item AND len(words) > 0
), document_places AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda first: array_to_string(words[first:first + width - 1], ' '))) AS passage
    FROM texts, (SELECT DISTINCT width FROM item_places)
    WHERE NOT is_item
), hit_words AS (
    SELECT document.id, item.id::VARCHAR AS item_id, unnest(range(document.place, document.place + item.width)) AS word
    FROM document_places AS document
    JOIN item_places AS item ON passage = array_to_string(item.words[item.place:item.place + item.width - 1], ' ')
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts
LEFT JOIN hits USING (id)
WHERE NOT is_item
