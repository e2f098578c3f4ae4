-- uses: canonical_origins
WITH frequent AS (
    SELECT country FROM (SELECT unnest(countries) AS country FROM canonical_origins)
    WHERE country <> 'Other' GROUP BY country HAVING 50 * count(*) > (SELECT count(*) FROM raw_products)
), labelled AS (
    SELECT row_id, countries, (SELECT coalesce(list(country ORDER BY country), []) FROM frequent) AS kept
    FROM canonical_origins
)
SELECT row_id, [CAST(list_contains(countries, c) AS INTEGER) FOR c IN kept] AS origin_flags,
       CAST(len([c FOR c IN countries IF NOT list_contains(kept, c)]) AS INTEGER) AS others
FROM labelled
