-- uses: numeric_values, text_values
WITH cells AS (
    SELECT column_name, 'numeric' AS kind, value IS NULL AS is_missing FROM numeric_values
    UNION ALL SELECT column_name, 'text', value IS NULL FROM text_values
)
SELECT column_name, kind, count(*) FILTER (is_missing) AS missing, 100 * missing / count(*) AS missing_pct,
       missing_pct > 25 AS over_limit
FROM (SELECT * FROM cells UNION ALL SELECT '*', 'all', is_missing FROM cells)
GROUP BY column_name, kind
