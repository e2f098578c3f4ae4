-- uses: percent_rates_to_fractions
-- The product table with finite doubles for measures and flags, and fractions for rates.
WITH finite_numbers AS (
    SELECT COLUMNS('_id$|_name$|_url$|_status$|^origin$|^crawled_at$'),
           CASE WHEN isfinite(CAST(COLUMNS('price$|_count$|^is_|discount|sold|rating|follower') AS DOUBLE))
                THEN CAST(COLUMNS('price$|_count$|^is_|discount|sold|rating|follower') AS DOUBLE) END
    FROM raw_products
)
SELECT * FROM finite_numbers JOIN percent_rates_to_fractions USING (row_id)
