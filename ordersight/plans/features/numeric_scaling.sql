-- uses: feature_table
WITH cells AS (
    SELECT order_id, split, unnest(range(11)) AS feature, unnest([
        total_item_price, total_freight_value, max_installments, customer_seller_distance_km,
        estimated_delivery_days, purchase_month, seller_bad_review_rate_smoothed, seller_late_rate_smoothed,
        seller_n_orders_to_date, product_bad_review_rate_smoothed, product_n_orders_to_date
    ]::DOUBLE[]) AS v
    FROM feature_table
), filled AS (
    SELECT * REPLACE (coalesce(v, middle) AS v)
    FROM cells
    LEFT JOIN (SELECT feature, median(v) AS middle FROM cells WHERE split = 'train' GROUP BY feature) USING (feature)
), moments AS (
    SELECT feature, avg(v) AS mean, if(min(v) = max(v), 1, stddev_pop(v)) AS deviation
    FROM filled
    WHERE split = 'train'
    GROUP BY feature
), scaled AS (
    SELECT order_id, list(coalesce((v - mean) / deviation, 0) ORDER BY feature) AS z
    FROM filled
    LEFT JOIN moments USING (feature)
    GROUP BY order_id
)
SELECT order_id, split, z[1] AS total_item_price, z[2] AS total_freight_value, z[3] AS max_installments,
    z[4] AS customer_seller_distance_km, z[5] AS estimated_delivery_days, z[6] AS purchase_month,
    z[7] AS seller_bad_review_rate_smoothed, z[8] AS seller_late_rate_smoothed, z[9] AS seller_n_orders_to_date,
    z[10] AS product_bad_review_rate_smoothed, z[11] AS product_n_orders_to_date,
    CASE WHEN split = 'train'
        THEN count(*) OVER (PARTITION BY split) / (2 * count(*) OVER (PARTITION BY split, bad_review))
    END AS class_weight
FROM feature_table
JOIN scaled USING (order_id)
