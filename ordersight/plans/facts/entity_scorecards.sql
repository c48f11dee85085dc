-- uses: order_facts
WITH sales AS (
    SELECT 'seller' AS entity_type, seller_id AS entity_id, order_id FROM order_items
    UNION
    SELECT 'product', product_id, order_id FROM order_items
)
SELECT entity_type, entity_id, count(*) AS n_orders,
    avg(bad_review::DOUBLE) AS bad_review_rate, count(*) FILTER (bad_review) AS bad_review_count,
    avg(is_late::DOUBLE) AS late_rate, avg(is_canceled_or_unavailable::DOUBLE) AS cancel_rate,
    min(order_purchase_timestamp) AS first_sale, max(order_purchase_timestamp) AS last_sale
FROM sales
LEFT JOIN order_facts USING (order_id)
WHERE entity_id IS NOT NULL
GROUP BY entity_type, entity_id
