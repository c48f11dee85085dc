-- uses: earlier_outcomes
WITH steps AS (
    SELECT seller_n, seller_n < lag(seller_n) OVER (PARTITION BY primary_seller_id ORDER BY place) AS seller_falls,
        product_n, product_n < lag(product_n) OVER (PARTITION BY primary_product_id ORDER BY place) AS product_falls
    FROM earlier_outcomes
    WHERE bad_review IS NOT NULL
)
SELECT 'seller' AS entity_type, count(seller_n) AS n_orders, count(*) FILTER (seller_falls) AS n_decreases FROM steps
UNION ALL
SELECT 'product', count(product_n), count(*) FILTER (product_falls) FROM steps
