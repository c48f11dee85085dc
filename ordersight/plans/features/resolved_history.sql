-- uses: order_facts, last_review
WITH labelled AS (
    SELECT order_id, primary_seller_id AS seller, primary_product_id AS product, bad_review, is_late,
        order_purchase_timestamp AS purchased, review_answer_timestamp AS answered,
        order_delivered_customer_date AS delivered
    FROM order_facts
    JOIN last_review USING (order_id)
    WHERE bad_review IS NOT NULL
), by_seller AS (
    SELECT own.order_id,
        count(*) FILTER (other.answered < own.purchased) AS seller_n,
        count(*) FILTER (other.answered < own.purchased AND other.bad_review) AS seller_bad_sum,
        count(*) FILTER (other.delivered < own.purchased) AS seller_late_n,
        count(*) FILTER (other.delivered < own.purchased AND other.is_late) AS seller_late_sum
    FROM labelled own
    LEFT JOIN labelled other ON other.seller = own.seller AND other.order_id != own.order_id
    WHERE own.seller IS NOT NULL AND own.purchased IS NOT NULL
    GROUP BY own.order_id
), by_product AS (
    SELECT own.order_id,
        count(*) FILTER (other.answered < own.purchased) AS product_n,
        count(*) FILTER (other.answered < own.purchased AND other.bad_review) AS product_bad_sum
    FROM labelled own
    LEFT JOIN labelled other ON other.product = own.product AND other.order_id != own.order_id
    WHERE own.product IS NOT NULL AND own.purchased IS NOT NULL
    GROUP BY own.order_id
)
SELECT *
FROM (SELECT order_id FROM labelled)
LEFT JOIN by_seller USING (order_id)
LEFT JOIN by_product USING (order_id)
