WITH history AS (
    SELECT title, min(current_price_vnd) AS lowest_price_vnd, median(current_price_vnd) AS median_price_vnd
    FROM book_observations WHERE current_price_vnd > 0 GROUP BY title)
SELECT title, category, current_price_vnd, discount_percentage, lowest_price_vnd, median_price_vnd,
    current_price_vnd = lowest_price_vnd AS at_lowest
FROM discount_alerts JOIN history USING (title)
ANTI JOIN library_holdings USING (title) ANTI JOIN owned_titles USING (title)
