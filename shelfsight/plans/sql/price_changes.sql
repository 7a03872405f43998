SELECT title, extracted_at AS changed_at, lag(extracted_at) OVER history AS previous_at,
    lag(price) OVER history AS old_price_vnd, price AS new_price_vnd,
    100 * (price - old_price_vnd)::DOUBLE / old_price_vnd AS change_percentage
FROM (SELECT title, extracted_at, max(current_price_vnd) AS price FROM priced_readings GROUP BY ALL)
WINDOW history AS (PARTITION BY title ORDER BY extracted_at)
QUALIFY old_price_vnd <> price
