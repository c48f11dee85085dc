-- uses: order_outcomes
WITH delays AS (
    SELECT least(greatest(days_late, -30), 60) AS v FROM order_outcomes WHERE days_late IS NOT NULL
), span AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS low, if(min(v) = max(v), 1, max(v) - min(v)) / 60 AS width
    FROM delays
    HAVING count(*) > 0
), bins AS (
    SELECT bin::INTEGER AS bin, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high
    FROM (SELECT *, unnest(range(60)) AS bin FROM span)
)
SELECT bin, bin_low, bin_high, count(v) AS n_orders
FROM bins
LEFT JOIN delays ON v >= bin_low - 1e-12 AND (v < bin_high - 1e-12 OR bin = 59)
GROUP BY ALL
