-- uses: usable_predictions
SELECT model, count(truth) AS n, count(*) - count(truth) AS skipped,
       sqrt(avg(pow(predicted - truth, 2))) AS rmse, avg(abs(predicted - truth)) AS mae,
       CASE WHEN min(truth) < max(truth) THEN 1 - rmse * rmse / var_pop(truth) END AS r2,
       sqrt(avg(pow(exp(predicted) - exp(truth), 2))) AS rmse_real, avg(abs(exp(predicted) - exp(truth))) AS mae_real,
       CASE WHEN min(truth) < max(truth) THEN 1 - rmse_real * rmse_real / var_pop(exp(truth)) END AS r2_real
FROM usable_predictions WHERE segment = 'all' GROUP BY model
