SELECT * EXCLUDE (book_id, udc_code, categorized_at, standard_price_vnd, all_keywords) FROM master_catalog
