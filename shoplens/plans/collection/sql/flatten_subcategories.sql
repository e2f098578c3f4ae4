-- uses: judged_responses
WITH entries AS (
    SELECT root_id, root_name, fetched_at, response_id,
           unnest(json_extract(doc, '$.data[*]')) AS entry,
           generate_subscripts(json_extract(doc, '$.data[*]'), 1) AS place
    FROM judged_responses JOIN root_categories USING (root_id)
    WHERE endpoint = 'category_responses' AND json_type(doc, '$.data') = 'ARRAY'
)
SELECT TRY_CAST(entry ->> 'id' AS BIGINT) AS category_id,
       CASE WHEN json_type(entry, 'name') = 'VARCHAR' THEN entry ->> 'name' END AS category_name,
       CASE WHEN json_type(entry, 'url_key') = 'VARCHAR' THEN entry ->> 'url_key' END AS url_key,
       root_id, root_name AS category_root_name
FROM entries
WHERE json_type(entry, 'id') LIKE '%BIGINT'
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY fetched_at DESC, response_id DESC, place) = 1
