-- uses: complaint_orders, order_facts
WITH counts AS (
    SELECT primary_seller_id, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, category_id,
        count(*) AS n_reviews
    FROM complaint_orders
    JOIN order_facts USING (order_id)
    WHERE primary_seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
), mix AS (
    SELECT *, n_reviews / sum(n_reviews) OVER (PARTITION BY primary_seller_id, purchase_month) AS mix_share,
        dense_rank() OVER (PARTITION BY primary_seller_id ORDER BY purchase_month) AS month_no
    FROM counts
)
SELECT mix.* EXCLUDE (month_no), CASE WHEN mix.month_no > 1 THEN coalesce(earlier.mix_share, 0) END AS previous_share
FROM mix
LEFT JOIN mix earlier ON earlier.primary_seller_id = mix.primary_seller_id
    AND earlier.category_id = mix.category_id AND earlier.month_no = mix.month_no - 1
