-- uses: fenced_values
SELECT column_name, count(value) AS n, q3 - q1 AS iqr,
       CASE WHEN q3 > q1 THEN q1 - 1.5 * iqr END AS lower_bound,
       CASE WHEN q3 > q1 THEN q3 + 1.5 * iqr END AS upper_bound,
       count(*) FILTER (outside AND q3 > q1) AS outliers, if(n > 0, 100 * outliers / n, 0) AS outlier_pct,
       min(value) FILTER (outside AND q3 > q1) AS min_outlier, max(value) FILTER (outside AND q3 > q1) AS max_outlier,
       CASE WHEN n = 0 THEN 'no data' WHEN q3 = q1 THEN 'no spread'
            WHEN avg(value) > median THEN 'right' WHEN avg(value) < median THEN 'left' ELSE 'balanced' END AS skew
FROM fenced_values GROUP BY column_name, q1, median, q3
