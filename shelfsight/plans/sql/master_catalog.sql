WITH labels AS (
    SELECT DISTINCT ON (book_id) * FROM book_categories ORDER BY categorized_at DESC, udc_code DESC, udc_name DESC)
SELECT md5(title) AS book_id, title, author AS author_name, publisher AS publisher_name,
    udc_code, udc_name AS category, categorized_at, publish_date, standard_price_vnd, current_price_vnd,
    coalesce(rating_score, 0) AS rating_score, coalesce(review_count, 0) AS review_count,
    is_bestseller IS TRUE AS is_bestseller, list_aggregate(list_sort(keywords), 'string_agg', ', ') AS all_keywords
FROM clean_books LEFT JOIN labels ON labels.book_id = md5(title)
