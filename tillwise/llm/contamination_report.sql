WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda place: array_to_string(words[place:place + width - 1], ' '))) AS phrase
    FROM (SELECT *, least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0)
), document_windows AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest(list_transform(
            range(1, len(words) - width + 2),
            lambda place: array_to_string(words[place:place + width - 1], ' '))) AS phrase
    FROM (
        SELECT id, words, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width
        FROM split WHERE NOT is_item)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
        FROM document_windows JOIN item_windows USING (phrase, width))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
