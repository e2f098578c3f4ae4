-- uses: judged_responses, flatten_subcategories
WITH newest AS (
    SELECT category_id, page, doc,
           json_type(doc, '$.paging.last_page') <> 'VARCHAR'
               AND TRY_CAST(doc ->> '$.paging.last_page' AS DOUBLE) > page AS leads_on
    FROM judged_responses
    WHERE endpoint = 'listing_pages' AND doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
), reached AS (
    SELECT category_id,
           CASE WHEN bool_or(page = 1 AND leads_on) AND bool_or(page = 2 AND leads_on) THEN 3
                WHEN bool_or(page = 1 AND leads_on) THEN 2 ELSE 1 END AS last_read
    FROM newest GROUP BY category_id
), entries AS (
    SELECT category_id, page,
           unnest(json_extract(doc, '$.data[*]')) AS entry,
           generate_subscripts(json_extract(doc, '$.data[*]'), 1) AS place
    FROM newest JOIN reached USING (category_id)
    WHERE page BETWEEN 1 AND last_read AND json_type(doc, '$.data') = 'ARRAY'
)
SELECT CASE WHEN json_type(entry, 'id') LIKE '%BIGINT' THEN TRY_CAST(entry ->> 'id' AS BIGINT) END AS product_id,
       CASE WHEN json_type(entry, 'name') = 'VARCHAR' THEN nullif(entry ->> 'name', '') END AS product_name,
       concat('https://shop.example/',
              CASE WHEN json_type(entry, 'url_path') = 'VARCHAR' THEN entry ->> 'url_path' END) AS product_url,
       category_id, nullif(category_name, '') AS category_name, nullif(category_root_name, '') AS category_root_name,
       page, CAST(place AS INTEGER) AS list_position
FROM entries JOIN flatten_subcategories USING (category_id)
WHERE json_type(entry) = 'OBJECT'
