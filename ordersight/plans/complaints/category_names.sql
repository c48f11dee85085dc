SELECT category_id, category_name FROM complaint_taxonomy WHERE category_id != 0
UNION ALL
SELECT 0, 'Uncategorized (parse error)'
