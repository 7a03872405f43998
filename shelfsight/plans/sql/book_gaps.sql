SELECT row_number() OVER (ORDER BY is_bestseller DESC, review_count DESC, publish_date DESC, title)::INT AS rank,
    title, author_name, category, publish_date, current_price_vnd, rating_score, review_count, is_bestseller
FROM stocked_catalog WHERE NOT held QUALIFY rank <= 100
