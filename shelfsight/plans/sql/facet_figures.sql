SELECT ['both', 'category', 'publisher', 'all'][grouping(category, publisher_name) + 1] AS scope,
    category, publisher_name, count(*) AS book_count, count(*) FILTER (is_bestseller) AS bestseller_count,
    min(current_price_vnd) AS min_price, max(current_price_vnd) AS max_price,
    max(rating) AS rating_max, median(rating) AS rating_median, min(rating) AS rating_min
FROM (SELECT *, if(rating_score > 0 AND isfinite(rating_score), rating_score, NULL) AS rating FROM master_catalog)
GROUP BY CUBE (category, publisher_name)
HAVING count(*) > 0 AND (category IS NOT NULL OR grouping(category) = 1)
