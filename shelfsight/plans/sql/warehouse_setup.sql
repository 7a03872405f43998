SELECT 'crawl_frontier' AS relation_name, 'table' AS kind, count(*) AS row_count FROM crawl_frontier
UNION ALL SELECT 'book_observations', 'table', count(*) FROM book_observations
UNION ALL SELECT 'book_categories', 'table', count(*) FROM book_categories
UNION ALL SELECT 'purchase_ledger', 'table', count(*) FROM purchase_ledger
UNION ALL SELECT 'library_holdings', 'table', count(*) FROM library_holdings
UNION ALL SELECT 'market_insights', 'table', count(*) FROM market_insights
UNION ALL SELECT 'clean_books', 'view', count(*) FROM clean_books
UNION ALL SELECT 'udc_taxonomy', 'view', count(*) FROM udc_taxonomy
UNION ALL SELECT 'dim_authors', 'view', count(*) FROM dim_authors
UNION ALL SELECT 'dim_publishers', 'view', count(*) FROM dim_publishers
UNION ALL SELECT 'dim_keywords', 'view', count(*) FROM dim_keywords
UNION ALL SELECT 'bridge_book_keywords', 'view', count(*) FROM bridge_book_keywords
UNION ALL SELECT 'fact_inventory', 'view', count(*) FROM fact_inventory
UNION ALL SELECT 'master_catalog', 'view', count(*) FROM master_catalog
UNION ALL SELECT 'category_gaps', 'view', count(*) FROM category_gaps
UNION ALL SELECT 'book_gaps', 'view', count(*) FROM book_gaps
UNION ALL SELECT 'top_books', 'view', count(*) FROM top_books
UNION ALL SELECT 'discount_alerts', 'view', count(*) FROM discount_alerts
