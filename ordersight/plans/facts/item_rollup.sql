WITH totals AS (
    SELECT order_id, count(*) AS n_items,
        count(DISTINCT product_id) AS n_distinct_products,
        count(DISTINCT seller_id) AS n_distinct_sellers,
        coalesce(sum(price) FILTER (NOT isnan(price)), 0) AS total_item_price,
        coalesce(sum(freight_value) FILTER (NOT isnan(freight_value)), 0) AS total_freight_value
    FROM order_items
    GROUP BY order_id
), dearest AS (
    SELECT order_id, seller_id, product_id
    FROM order_items
    WHERE NOT isnan(price)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price DESC, order_item_id) = 1
)
SELECT totals.*, product_category_name_english AS primary_category, seller_id AS primary_seller_id,
    product_id AS primary_product_id
FROM totals
LEFT JOIN dearest USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
