-- uses: item_rollup, zip_centroids
WITH located AS (
    SELECT order_id, buyer.lat AS customer_lat, buyer.lng AS customer_lng,
        seller_zip_code_prefix, seller_state, seller_city, shop.lat AS seller_lat, shop.lng AS seller_lng,
        pow(sin(radians(shop.lat - buyer.lat) / 2), 2)
            + cos(radians(buyer.lat)) * cos(radians(shop.lat)) * pow(sin(radians(shop.lng - buyer.lng) / 2), 2) AS h
    FROM market_orders
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN item_rollup USING (order_id)
    LEFT JOIN sellers ON seller_id = primary_seller_id
    LEFT JOIN zip_centroids buyer ON buyer.zip_code_prefix = customer_zip_code_prefix
    LEFT JOIN zip_centroids shop ON shop.zip_code_prefix = seller_zip_code_prefix
)
SELECT * EXCLUDE (h),
    CASE WHEN h IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(greatest(least(h, 1), 0))) END AS customer_seller_distance_km
FROM located
