-- uses: numeric_values
-- Every value of the measures and rates, with its column's quartiles and whether it is outside the fences.
WITH quartiles AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM numeric_values WHERE is_measure_or_rate GROUP BY column_name
)
SELECT column_name, value, q1, median, q3, value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS outside
FROM numeric_values JOIN quartiles USING (column_name)
