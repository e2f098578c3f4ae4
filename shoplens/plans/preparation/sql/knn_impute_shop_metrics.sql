-- uses: typed_products
-- Brute force: every distinct incomplete row is compared with every donor that could be chosen.
WITH points AS (
    SELECT row_id, [store_review_count, total_follower, cancel_by_seller_rate, return_rate] AS v FROM typed_products
), cells AS (
    SELECT row_id, v, unnest(v) AS value, unnest(range(1, 5)) AS target FROM points
), gaps AS (
    SELECT DISTINCT v, target FROM cells WHERE value IS NULL
), donors AS (
    SELECT * FROM cells WHERE value IS NOT NULL QUALIFY row_number() OVER (PARTITION BY v, target ORDER BY row_id) <= 5
), differences AS (
    SELECT g.v, target, d.row_id, d.value, g.v[1] - d.v[1] AS a, g.v[2] - d.v[2] AS b, g.v[3] - d.v[3] AS c,
           g.v[4] - d.v[4] AS e
    FROM gaps g JOIN donors d USING (target)
), distances AS (
    SELECT v, target, row_id, value,
           sqrt(4 / nullif(if(a IS NULL, 0, 1) + if(b IS NULL, 0, 1) + if(c IS NULL, 0, 1) + if(e IS NULL, 0, 1), 0)
                * (coalesce(a * a, 0) + coalesce(b * b, 0) + coalesce(c * c, 0) + coalesce(e * e, 0))) AS distance
    FROM differences
), nearest AS (
    SELECT * FROM distances WHERE distance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v, target ORDER BY distance, row_id) <= 5
), estimates AS (
    SELECT v, target,
           coalesce(avg(value) FILTER (distance = 0),
                    sum(value / nullif(distance, 0)) / sum(1 / nullif(distance, 0))) AS estimate
    FROM nearest GROUP BY v, target
), filled AS (
    SELECT row_id, target, coalesce(value, estimate, avg(value) OVER (PARTITION BY target)) AS value
    FROM cells LEFT JOIN estimates USING (v, target)
)
SELECT row_id, max(value) FILTER (target = 1) AS store_review_count, max(value) FILTER (target = 2) AS total_follower,
       max(value) FILTER (target = 3) AS cancel_by_seller_rate, max(value) FILTER (target = 4) AS return_rate
FROM filled GROUP BY row_id
