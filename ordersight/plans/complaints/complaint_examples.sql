-- uses: complaint_orders, last_review
SELECT category_id, category_name,
    row_number() OVER (PARTITION BY category_id ORDER BY order_id)::INTEGER AS example_no,
    order_id, review_comment_message
FROM complaint_orders
JOIN last_review USING (order_id)
QUALIFY example_no <= 3
