-- uses: entity_scorecards
SELECT entity_id AS product_id, card.* EXCLUDE (entity_type, entity_id), product_category_name_english AS category
FROM entity_scorecards card
LEFT JOIN products ON products.product_id = entity_id
LEFT JOIN category_translation USING (product_category_name)
WHERE entity_type = 'product'
