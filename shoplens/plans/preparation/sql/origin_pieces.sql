-- uses: normalize_product_text
-- Every non-empty piece of every origin, with its country if the spelling is known.
SELECT row_id, trim(piece) AS spelling, country
FROM (SELECT row_id, unnest(regexp_split_to_array(origin_text, '[/,;|]')) AS piece FROM normalize_product_text)
LEFT JOIN origin_aliases ON origin_aliases.spelling = trim(piece)
WHERE trim(piece) <> ''
