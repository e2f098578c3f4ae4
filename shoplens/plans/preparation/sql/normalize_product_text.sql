WITH texts AS (
    SELECT row_id, product_name AS name_text, origin AS origin_text FROM raw_products
), without_notes AS (
    SELECT row_id,
           regexp_replace(replace(nfc_normalize(coalesce(COLUMNS('_text$'), '')), '...', ' '), '\(.*?\)', '', 'g')
    FROM texts
)
SELECT row_id, lower(trim(regexp_replace(COLUMNS('_text$'), '[\s\v\x{85}\pZ]+', ' ', 'g'))) FROM without_notes
