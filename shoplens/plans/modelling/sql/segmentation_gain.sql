WITH errors AS (
    SELECT segment, model, sample_id, avg(miss * miss) AS error
    FROM (SELECT *, quantity_sold_ground_truth - greatest(quantity_sold_predicted, 0) AS miss FROM saved_predictions
          WHERE isfinite(quantity_sold_ground_truth) AND isfinite(quantity_sold_predicted))
    GROUP BY ALL
)
SELECT own.segment, own.model AS segment_model, whole.model AS full_model, count(*) AS samples,
       nullif(sqrt(avg(own.error)), 'inf') AS rmse_segment, nullif(sqrt(avg(whole.error)), 'inf') AS rmse_full,
       rmse_full - rmse_segment AS gain,
       count(*) FILTER (own.error + 1e-9 < whole.error) AS wins,
       count(*) FILTER (whole.error + 1e-9 < own.error) AS losses
FROM errors AS own JOIN errors AS whole USING (sample_id)
WHERE own.segment IN ('low', 'high') AND whole.segment = 'all'
GROUP BY 1, 2, 3
