-- uses: numeric_values
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n,
       CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
            AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
            THEN corr(a.value, b.value) END AS r
FROM numeric_values a JOIN numeric_values b ON a.row_id = b.row_id AND a.column_name < b.column_name
WHERE a.is_measure AND b.is_measure
GROUP BY a.column_name, b.column_name
