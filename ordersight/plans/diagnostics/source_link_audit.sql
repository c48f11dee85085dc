WITH links(child_table, child_column, parent_table) AS (
    VALUES ('order_items', 'order_id', 'market_orders'), ('order_payments', 'order_id', 'market_orders'),
        ('order_reviews', 'order_id', 'market_orders'), ('market_orders', 'customer_id', 'customers'),
        ('order_items', 'product_id', 'products'), ('order_items', 'seller_id', 'sellers'),
        ('products', 'product_category_name', 'category_translation'),
        ('customers', 'customer_zip_code_prefix', 'geolocation'), ('sellers', 'seller_zip_code_prefix', 'geolocation')
),
children(child_table, child_column, value) AS (
    SELECT 'order_items', 'order_id', order_id FROM order_items
    UNION ALL SELECT 'order_payments', 'order_id', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', 'order_id', order_id FROM order_reviews
    UNION ALL SELECT 'market_orders', 'customer_id', customer_id FROM market_orders
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM order_items
    UNION ALL SELECT 'products', 'product_category_name', product_category_name FROM products
    UNION ALL SELECT 'customers', 'customer_zip_code_prefix', customer_zip_code_prefix::VARCHAR FROM customers
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', seller_zip_code_prefix::VARCHAR FROM sellers
),
parents(parent_table, value) AS (
    SELECT 'market_orders', order_id FROM market_orders
    UNION SELECT 'customers', customer_id FROM customers
    UNION SELECT 'products', product_id FROM products
    UNION SELECT 'sellers', seller_id FROM sellers
    UNION SELECT 'category_translation', product_category_name FROM category_translation
    UNION SELECT 'geolocation', geolocation_zip_code_prefix::VARCHAR FROM geolocation
),
counted AS (
    SELECT child_table, child_column, value, count(*) AS n, value IS NOT NULL AND count(parents.value) = 0 AS is_orphan
    FROM children JOIN links USING (child_table, child_column) LEFT JOIN parents USING (parent_table, value)
    GROUP BY child_table, child_column, value
)
SELECT child_table, child_column, parent_table, coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (is_orphan), 0)::BIGINT AS n_orphan_rows, count(*) FILTER (is_orphan) AS n_orphan_keys,
    (SELECT count(value) FROM parents WHERE parent_table = links.parent_table)
        - count(value) FILTER (NOT is_orphan) AS n_unused_keys,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS max_rows_per_key
FROM links LEFT JOIN counted USING (child_table, child_column)
GROUP BY child_table, child_column, parent_table
