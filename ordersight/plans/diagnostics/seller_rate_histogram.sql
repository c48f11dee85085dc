-- uses: seller_volume_rates
WITH rates AS (
    SELECT bad_review_rate AS v FROM seller_volume_rates WHERE bad_review_rate IS NOT NULL
), span AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS low, if(min(v) = max(v), 1, max(v) - min(v)) / 30 AS width
    FROM rates
    HAVING count(*) > 0
), bins AS (
    SELECT bin::INTEGER AS bin, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high
    FROM (SELECT *, unnest(range(30)) AS bin FROM span)
)
SELECT bin, bin_low, bin_high, count(v) AS n_sellers
FROM bins
LEFT JOIN rates ON v >= bin_low - 1e-12 AND (v < bin_high - 1e-12 OR bin = 29)
GROUP BY ALL
