SELECT 'subjects' AS search_name, * FROM grid_rows
WHERE category IN ('Social Sciences', 'Literature') AND current_price_vnd BETWEEN 50000 AND 200000
UNION ALL
SELECT 'unattributed', * FROM grid_rows
WHERE author_name IN ('Unknown Author', 'Nhiều tác giả') AND publisher_name IN ('Unknown Publisher', 'Gagix Press')
    AND current_price_vnd BETWEEN 0 AND 1000000
UNION ALL
SELECT 'bestsellers', * FROM grid_rows WHERE is_bestseller AND current_price_vnd BETWEEN 0 AND 150000
