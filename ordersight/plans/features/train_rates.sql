-- uses: time_split, order_facts
SELECT avg(bad_review::DOUBLE) AS bad_rate, avg(is_late::DOUBLE) AS late_rate
FROM order_facts
WHERE order_id IN (SELECT order_id FROM time_split WHERE split = 'train')
