-- uses: fenced_values
SELECT column_name, count(value) AS n, q1, median, q3,
       min(value) FILTER (NOT outside) AS whisker_low, max(value) FILTER (NOT outside) AS whisker_high,
       count(*) FILTER (outside) AS outliers
FROM fenced_values GROUP BY column_name, q1, median, q3
