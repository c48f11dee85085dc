SELECT order_id, order_item_id, product_id, product_category_name_english AS category
FROM order_items
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
