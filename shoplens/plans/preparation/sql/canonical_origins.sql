-- uses: origin_pieces
SELECT row_id, list_sort(list(DISTINCT coalesce(country, 'Other'))) AS countries,
       array_to_string(countries, ', ') AS origin,
       CAST(count(spelling) - count(country) AS INTEGER) AS unmatched
FROM (SELECT row_id FROM raw_products) LEFT JOIN origin_pieces USING (row_id)
GROUP BY row_id
