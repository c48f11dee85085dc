-- uses: earlier_outcomes
SELECT order_id, primary_category, n_earlier, global_bad_rate, global_late_rate, category_bad_rate
FROM earlier_outcomes
WHERE bad_review IS NOT NULL
