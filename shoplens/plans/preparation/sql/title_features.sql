-- uses: marketing_keywords
WITH titles AS (
    SELECT row_id, coalesce(product_name, '') AS title, (SELECT keywords FROM marketing_keywords) AS keywords
    FROM raw_products
)
SELECT row_id,
       CAST(len(regexp_extract_all(lower(title), array_to_string(keywords, '|'))) AS INTEGER) AS hot_keyword_count,
       [CAST(contains(lower(title), k) AS INTEGER) FOR k IN keywords] AS keyword_flags,
       CAST(length(title) AS INTEGER) AS name_length,
       CAST(len(regexp_extract_all(title, '[^\s\v\x{85}\pZ]+')) AS INTEGER) AS name_word_count
FROM titles
