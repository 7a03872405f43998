SELECT row_number() OVER (ORDER BY is_bestseller DESC, review_count DESC, rating_score DESC, title)::INT AS rank,
    title, author_name, category, all_keywords, rating_score, review_count, is_bestseller, current_price_vnd
FROM master_catalog WHERE is_bestseller OR review_count > 0 QUALIFY rank <= 100
