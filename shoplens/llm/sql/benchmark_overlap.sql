-- uses: folded_documents
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM folded_documents
), items AS (
    SELECT item_id, least(len(words), 13) AS width, words
    FROM (SELECT item_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
                 regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark)
    WHERE len(words) > 0
), windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + width - 1], ' ')
                            FOR i IN generate_series(1, len(words) - width + 1)]) AS run
    FROM items
), runs AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS run
    FROM texts, (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(list_count(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
