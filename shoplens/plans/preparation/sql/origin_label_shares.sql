-- uses: canonical_origins
SELECT country, count(*) / (SELECT count(*) FROM raw_products) AS share,
       country <> 'Other' AND 50 * count(*) > (SELECT count(*) FROM raw_products) AS has_flag
FROM (SELECT unnest(countries) AS country FROM canonical_origins) GROUP BY country
