-- uses: normalize_product_text
WITH ways AS (
    SELECT row_id, way,
           [trim(piece) FOR piece IN regexp_split_to_array(origin_text, marks) IF trim(piece) <> ''] AS pieces
    FROM normalize_product_text, (VALUES (1, '[/,;|]'), (2, '[/,;]'), (3, '[/,-]')) AS separators(way, marks)
), labels AS (
    SELECT row_id, coalesce(country, 'Other') AS country, list(DISTINCT way) AS ways
    FROM (SELECT row_id, way, unnest(if(len(pieces) = 0, [NULL], pieces)) AS spelling FROM ways)
    LEFT JOIN origin_aliases USING (spelling)
    GROUP BY 1, 2
)
SELECT country, count(*) FILTER (1 IN ways) AS by_cleaning, count(*) FILTER (2 IN ways) AS by_analysis,
       count(*) FILTER (3 IN ways) AS by_encoding, count(*) FILTER (len(ways) < 3) AS disputed
FROM labels GROUP BY country
