-- uses: folded_documents
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
                                  FOR i IN generate_series(1, greatest(len(words) - 4, sign(len(words))))]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM folded_documents)
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings AS a JOIN postings AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM sets
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(member) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
