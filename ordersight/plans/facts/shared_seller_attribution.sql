-- uses: order_outcomes
WITH parts AS (
    SELECT order_id, seller_id, bad_review, sum(if(price > 0 AND NOT isnan(price), price, 0)) AS price
    FROM order_items
    JOIN order_outcomes USING (order_id)
    WHERE seller_id IS NOT NULL AND bad_review IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT seller_id, bad_review, count(*) OVER whole AS n_sellers,
        if(sum(price) OVER whole > 0, price / sum(price) OVER whole, 1 / count(*) OVER whole) AS part
    FROM parts
    WINDOW whole AS (PARTITION BY order_id)
)
SELECT seller_id, count(*) AS n_orders, count(*) FILTER (n_sellers > 1) AS n_shared_orders,
    sum(part) AS order_share, sum(if(bad_review, part, 0)) AS bad_share,
    bad_share / nullif(order_share, 0) AS shared_bad_rate
FROM shares
GROUP BY seller_id
