-- uses: order_facts, train_rates
WITH sequenced AS (
    SELECT * REPLACE (coalesce(primary_category, 'unknown') AS primary_category),
        bad_review::DOUBLE AS bad, CASE WHEN bad_review IS NOT NULL THEN is_late::DOUBLE END AS late,
        row_number() OVER (ORDER BY order_purchase_timestamp NULLS LAST, order_id) AS place
    FROM order_facts
)
SELECT *,
    count(bad) OVER everyone AS n_earlier,
    coalesce(avg(bad) OVER everyone, (SELECT bad_rate FROM train_rates)) AS global_bad_rate,
    coalesce(avg(late) OVER everyone, (SELECT late_rate FROM train_rates)) AS global_late_rate,
    coalesce(avg(bad) OVER category, avg(bad) OVER everyone, (SELECT bad_rate FROM train_rates)) AS category_bad_rate,
    if(primary_seller_id IS NULL, NULL, count(bad) OVER seller) AS seller_n,
    if(primary_seller_id IS NULL, NULL, count(nullif(bad, 0)) OVER seller) AS seller_bad_sum,
    if(primary_seller_id IS NULL, NULL, count(late) OVER seller) AS seller_late_n,
    if(primary_seller_id IS NULL, NULL, count(nullif(late, 0)) OVER seller) AS seller_late_sum,
    if(primary_product_id IS NULL, NULL, count(bad) OVER product) AS product_n,
    if(primary_product_id IS NULL, NULL, count(nullif(bad, 0)) OVER product) AS product_bad_sum
FROM sequenced
WINDOW everyone AS (ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    category AS (PARTITION BY primary_category ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    seller AS (PARTITION BY primary_seller_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    product AS (PARTITION BY primary_product_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
