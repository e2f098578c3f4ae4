-- uses: knn_impute_shop_metrics
-- The imputed shop metrics, with the two counters clipped to their percentiles and to at least 0.
SELECT row_id, cancel_by_seller_rate, return_rate,
       CASE WHEN COLUMNS('count|follower') IS NOT NULL THEN
           greatest(least(COLUMNS('count|follower'), quantile_cont(COLUMNS('count|follower'), 0.99) OVER ()),
                    quantile_cont(COLUMNS('count|follower'), 0.01) OVER (), 0) END
FROM knn_impute_shop_metrics
