-- uses: feature_table
WITH cells AS (
    SELECT order_id, split, unnest([1, 2, 3, 4]) AS feature,
        unnest([primary_category, primary_payment_type, customer_state, purchase_season]) AS v
    FROM feature_table
), layout AS (
    SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v NULLS LAST) - 1 AS code,
        row_number() OVER (ORDER BY feature, v NULLS LAST) - 1 AS slot
    FROM (SELECT DISTINCT feature, v FROM cells WHERE split = 'train')
), coded AS (
    SELECT order_id, split,
        list(CASE WHEN cells.v IS NOT NULL THEN coalesce(code, -1) END ORDER BY cells.feature)::INTEGER[] AS codes,
        coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), [])::INTEGER[] AS hot_slots
    FROM cells
    LEFT JOIN layout ON layout.feature = cells.feature AND layout.v IS NOT DISTINCT FROM cells.v
    GROUP BY order_id, split
)
SELECT order_id, split, codes[1] AS category_code, codes[2] AS payment_code, codes[3] AS state_code,
    codes[4] AS season_code, (SELECT count(*) FROM layout)::INTEGER AS n_slots, hot_slots
FROM coded
