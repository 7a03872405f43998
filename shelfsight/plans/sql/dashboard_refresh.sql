WITH found AS (
    SELECT *, if(rating_score > 0, try_cast(rating_score::VARCHAR AS DECIMAL(38, 20)), NULL) AS rating
    FROM (FROM filter_catalog UNION ALL SELECT 'all', * FROM grid_rows)),
figures AS (
    SELECT search_name, count(title) AS book_count, count(*) FILTER (is_bestseller) AS bestseller_count,
        round(max(rating), 1)::DOUBLE AS rating_max,
        round((quantile_disc(rating, 0.5) - quantile_disc(-rating, 0.5)) * 0.5, 1)::DOUBLE AS rating_median,
        round(min(rating), 1)::DOUBLE AS rating_min
    FROM (SELECT unnest(['all', 'subjects', 'unattributed', 'bestsellers']) AS search_name)
    LEFT JOIN found USING (search_name) GROUP BY search_name)
SELECT *, coalesce(rating_max || ' | ' || rating_median || ' | ' || rating_min, 'N/A') AS rating_label,
    (SELECT coalesce(min(current_price_vnd), 0) FROM grid_rows) AS min_price,
    (SELECT coalesce(max(current_price_vnd), 1000000) FROM grid_rows) AS max_price,
    (SELECT count(*) FROM owned_titles) AS owned_count,
    (SELECT max(analyzed_at) FROM market_insights) AS last_analyzed_at
FROM figures
