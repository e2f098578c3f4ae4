-- uses: displayed_values
WITH kernels AS (
    SELECT column_name, min(shown) AS low, max(shown) AS high, stddev_samp(shown) * pow(count(*), -0.2) AS bandwidth
    FROM displayed_values GROUP BY column_name HAVING low < high
), curves AS (
    SELECT column_name, CAST(step AS INTEGER) AS point, low + step * (high - low) / 199 AS x, bandwidth,
           sum(n * exp(-pow((low + step * (high - low) / 199 - shown) / bandwidth, 2) / 2)) / sum(n) / bandwidth
                / sqrt(2 * pi()) AS density
    FROM (SELECT *, unnest(range(200)) AS step FROM kernels)
    JOIN (SELECT column_name, shown, count(*) AS n FROM displayed_values GROUP BY ALL) USING (column_name)
    GROUP BY column_name, step, low, high, bandwidth
)
SELECT column_name, point, x, if(density < 1e-12, 0, density) AS density, bandwidth FROM curves
