-- uses: negative_reviews, current_labels, category_names, order_facts
SELECT order_id, category_id, category_name, is_late, primary_category, order_value, customer_state
FROM negative_reviews
JOIN current_labels USING (order_id)
JOIN order_facts USING (order_id)
LEFT JOIN category_names USING (category_id)
