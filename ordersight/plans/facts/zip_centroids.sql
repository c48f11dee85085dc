WITH points AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
        geolocation_city AS city, geolocation_state AS state
    FROM geolocation
), counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY zip_code_prefix, city) AS city_votes,
        count(*) OVER (PARTITION BY zip_code_prefix, state) AS state_votes
    FROM points
)
SELECT zip_code_prefix,
    avg(lat) FILTER (NOT isnan(lat)) AS lat,
    avg(lng) FILTER (NOT isnan(lng)) AS lng,
    first(city ORDER BY city_votes DESC, city) FILTER (city IS NOT NULL) AS city,
    first(state ORDER BY state_votes DESC, state) FILTER (state IS NOT NULL) AS state
FROM counted
GROUP BY zip_code_prefix
