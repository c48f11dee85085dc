-- uses: category_rates
(SELECT 'worst' AS side, * FROM category_rates ORDER BY risk_rank LIMIT 10)
UNION ALL
(SELECT 'best', * FROM category_rates ORDER BY risk_rank DESC LIMIT 10)
