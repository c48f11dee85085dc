-- uses: order_facts
WITH debuts AS (
    SELECT seller_id, product_id, min(order_purchase_timestamp) AS debut
    FROM order_items JOIN market_orders USING (order_id) GROUP BY ALL
), starts AS (
    SELECT seller_id AS primary_seller_id, min(debut) AS first_sale FROM debuts GROUP BY ALL
), listings AS (
    FROM products UNION ALL BY NAME
    FROM (VALUES (NULL::BIGINT, NULL::BIGINT, NULL::BIGINT))
        AS absent(product_weight_g, product_photos_qty, product_description_length)
), traits AS (
    SELECT bad_review, product_weight_g, product_photos_qty, product_description_length,
        (epoch_us(order_purchase_timestamp) - epoch_us(first_sale)) // 86400000000 AS seller_tenure_days,
        CASE WHEN seller_tenure_days IS NOT NULL THEN (
            SELECT count(debuts.product_id) FROM debuts
            WHERE seller_id = order_facts.primary_seller_id AND debut < order_purchase_timestamp
        ) END AS seller_catalog_size
    FROM order_facts LEFT JOIN starts USING (primary_seller_id) LEFT JOIN listings ON product_id = primary_product_id
    WHERE bad_review IS NOT NULL
), banded AS (
    SELECT *, if(value IS NULL, -1, 5 * (rank() OVER (PARTITION BY trait ORDER BY value NULLS LAST) - 1)
        // nullif(count(value) OVER (PARTITION BY trait), 0))::INT AS band
    FROM traits UNPIVOT INCLUDE NULLS (value FOR trait IN (COLUMNS(* EXCLUDE (bad_review))))
), bands AS (
    SELECT trait, band, min(value) AS low, max(value) AS high, count(*) AS n_orders,
        avg(bad_review::DOUBLE) AS bad_review_rate
    FROM banded GROUP BY ALL
)
SELECT *, (
    SELECT stddev_pop(own.bad_review_rate) FROM banded JOIN bands own USING (trait, band)
    WHERE band >= 0 AND own.trait = bands.trait
) AS weighted_std
FROM bands
