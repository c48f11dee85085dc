-- uses: order_facts
WITH measured AS (
    SELECT 'review_score' AS measure, is_late AS flag, review_score::DOUBLE AS v FROM order_facts
    UNION ALL SELECT 'total_item_price', bad_review, total_item_price FROM order_facts
    UNION ALL SELECT 'total_freight_value', bad_review, total_freight_value FROM order_facts
    UNION ALL SELECT 'customer_seller_distance_km', bad_review, customer_seller_distance_km FROM order_facts
), boxed AS (
    SELECT *, quantile_cont(v, 0.25) OVER box AS q1, quantile_cont(v, 0.5) OVER box AS q2,
        quantile_cont(v, 0.75) OVER box AS q3, quantile_cont(v, 0.95) OVER (PARTITION BY measure) AS p95_overall,
        v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM measured
    WHERE flag IS NOT NULL AND v IS NOT NULL
    WINDOW box AS (PARTITION BY measure, flag)
)
SELECT measure, flag, count(*) AS n, q1, q2, q3,
    least(min(v) FILTER (inside), q1) AS whisker_low, greatest(max(v) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers, p95_overall
FROM boxed
GROUP BY measure, flag, q1, q2, q3, p95_overall
