-- uses: entity_scorecards
SELECT entity_id AS seller_id, card.* EXCLUDE (entity_type, entity_id), seller_state, seller_city
FROM entity_scorecards card
LEFT JOIN sellers ON sellers.seller_id = entity_id
WHERE entity_type = 'seller'
