FROM book_observations
WHERE title IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY title
    ORDER BY extracted_at DESC, current_price_vnd DESC, author DESC, publisher DESC, publish_date DESC,
        cover_type DESC, page_count DESC, standard_price_vnd DESC, overview DESC,
        list_transform(keywords, lambda word: coalesce('+' || word, '')) DESC,
        rating_score DESC, review_count DESC, is_bestseller DESC)
