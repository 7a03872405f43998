SELECT 'macro' AS kind, concat('MACRO CATEGORY GAPS (Highest Volume Missing):', chr(10), string_agg(
    format('- {}: Missing {} books', category, collection_gap_volume) || chr(10), '' ORDER BY rank)) AS brief
FROM top_category_gaps
UNION ALL
SELECT 'micro', concat('MICRO BOOK GAPS (Top 50 Priority Targets):', chr(10), string_agg(
    format('- {} by {} | {} | {} {} {}', title, author_name, coalesce(category, 'None'), publish_date,
        if(is_bestseller, '[BESTSELLER]', ''),
        if(review_count = 0, '(New/No Reviews)', format('({} reviews, {} stars)', review_count, rating_score::VARCHAR))
    ) || chr(10), '' ORDER BY rank))
FROM open_gaps
