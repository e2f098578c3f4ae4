WITH numbers AS (
    SELECT row_id,
           TRY_CAST(regexp_extract(replace(COLUMNS('^(cancel_by_seller|return)_rate$'), '%', ''),
               '^[\s\v\x{85}\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x{85}\pZ]*$',
                                   1) AS DOUBLE),
           if(bool_or(contains(cancel_by_seller_rate, '%')) OVER (), 100, 1) AS cancel_unit,
           if(bool_or(contains(return_rate, '%')) OVER (), 100, 1) AS return_unit
    FROM raw_products
)
SELECT row_id,
       CASE WHEN isfinite(cancel_by_seller_rate) THEN cancel_by_seller_rate / cancel_unit END AS cancel_by_seller_rate,
       CASE WHEN isfinite(return_rate) THEN return_rate / return_unit END AS return_rate
FROM numbers
