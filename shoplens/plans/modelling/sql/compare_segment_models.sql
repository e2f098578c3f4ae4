-- uses: usable_predictions
SELECT segment, model, count(truth) AS n, count(*) FILTER (predicted < 0) AS clipped,
       avg(abs(raised - truth)) AS mae, sqrt(avg(pow(raised - truth, 2))) AS rmse,
       CASE WHEN min(truth) < max(truth) THEN 1 - rmse * rmse / var_pop(truth) END AS r2,
       least(min(truth), min(raised)) AS axis_min, greatest(max(truth), max(raised)) AS axis_max
FROM usable_predictions WHERE segment IN ('low', 'high') GROUP BY segment, model
