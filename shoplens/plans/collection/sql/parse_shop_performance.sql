-- uses: judged_responses
WITH newest AS (
    SELECT store_id,
           [CASE WHEN json_type(doc, k) = 'VARCHAR' THEN json_extract_string(doc, k) END
            FOR k IN ['cancel_by_seller_rate_l4w', 'cancel_by_seller_rate_l4w_status', 'return_rate_l4w',
                      'return_rate_l4w_status']] AS texts
    FROM judged_responses
    WHERE endpoint = 'shop_performance' AND doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT store_id, texts[1] AS cancel_by_seller_rate, texts[2] AS cancel_by_seller_rate_status,
       texts[3] AS return_rate, texts[4] AS return_rate_status
FROM newest
