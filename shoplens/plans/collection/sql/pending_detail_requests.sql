-- uses: collect_listings, judged_responses
WITH needed AS (
    SELECT product_id, nullif(regexp_extract(product_url, 'spid=([^&]*)', 1), '') AS spid, count(*) AS listings
    FROM collect_listings WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT n.product_id, n.spid, n.listings, count(DISTINCT r.response_id) AS attempts,
       first(r.http_status ORDER BY r.fetched_at DESC, r.response_id DESC) AS last_status
FROM needed n
LEFT JOIN judged_responses r
    ON r.endpoint = 'product_details' AND r.product_id = n.product_id AND r.spid IS NOT DISTINCT FROM n.spid
GROUP BY n.product_id, n.spid, n.listings
HAVING count(r.doc) = 0
