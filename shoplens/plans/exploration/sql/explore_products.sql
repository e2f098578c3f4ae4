-- uses: numeric_profile, text_values, iqr_outlier_report
WITH described AS (
    SELECT column_name, 'numeric' AS kind, n AS present, missing, distinct_values, mean, median, std, minimum, maximum
    FROM numeric_profile
    UNION ALL BY NAME
    SELECT column_name, 'text' AS kind, count(value) AS present, count(*) - count(value) AS missing,
           count(DISTINCT value) AS distinct_values
    FROM text_values GROUP BY column_name
)
SELECT described.*, outliers,
       CASE WHEN column_name IN ('product_id', 'product_url') THEN present + missing - distinct_values
            - least(missing, 1) END AS repeats
FROM described LEFT JOIN iqr_outlier_report USING (column_name)
