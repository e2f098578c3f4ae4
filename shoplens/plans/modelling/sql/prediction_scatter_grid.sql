-- uses: usable_predictions
WITH points AS (
    SELECT segment, model, truth, if(segment = 'all', predicted, raised) AS shown FROM usable_predictions
    WHERE truth IS NOT NULL
), limits AS (
    SELECT segment, model, least(min(truth), min(shown)) AS axis_min, greatest(max(truth), max(shown)) AS axis_max
    FROM points GROUP BY segment, model
)
SELECT segment, model,
       CAST(if(axis_max > axis_min, least(floor(20 * (truth - axis_min) / (axis_max - axis_min)), 19),
               0) AS INTEGER) AS truth_cell,
       CAST(if(axis_max > axis_min, least(floor(20 * (shown - axis_min) / (axis_max - axis_min)), 19),
               0) AS INTEGER) AS predicted_cell,
       count(*) AS n, axis_min, axis_max
FROM points JOIN limits USING (segment, model) GROUP BY ALL
