WITH candidates AS (
    SELECT open_gaps.* EXCLUDE (rank), coalesce(collection_gap_volume, 0) AS category_gap
    FROM open_gaps LEFT JOIN top_category_gaps USING (category))
SELECT row_number() OVER (
        ORDER BY is_bestseller DESC, category_gap DESC, review_count DESC, publish_date DESC, title)::INT AS rank,
    title, category, category_gap, review_count, is_bestseller,
    format('a {} with {} reviews and a category gap of {} books',
        if(is_bestseller, 'bestseller', 'title'), review_count, category_gap) AS reason
FROM candidates QUALIFY rank <= 3
