-- uses: earlier_outcomes
SELECT order_id, primary_seller_id, primary_product_id,
    seller_n, seller_bad_sum, seller_late_n, seller_late_sum, product_n, product_bad_sum
FROM earlier_outcomes
WHERE bad_review IS NOT NULL
