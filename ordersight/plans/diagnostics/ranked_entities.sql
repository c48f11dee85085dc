-- uses: entity_scorecards
SELECT entity_type, entity_id,
    row_number() OVER (PARTITION BY entity_type ORDER BY bad_review_rate DESC NULLS LAST, entity_id) AS risk_rank,
    * EXCLUDE (entity_type, entity_id)
FROM entity_scorecards
WHERE n_orders >= 10
