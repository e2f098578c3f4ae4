-- uses: collect_listings, parse_product_details
SELECT l.*, d.* EXCLUDE (product_id) REPLACE (nullif(d.brand_name, '') AS brand_name)
FROM collect_listings l
LEFT JOIN parse_product_details d
    ON d.product_id = l.product_id
         AND d.spid IS NOT DISTINCT FROM nullif(regexp_extract(l.product_url, 'spid=([^&]*)', 1), '')
