WITH days AS (
    SELECT title, (extracted_at AT TIME ZONE 'UTC')::DATE AS price_day, count(*) AS readings,
        min(current_price_vnd) AS low_vnd, max(current_price_vnd) AS high_vnd,
        last(current_price_vnd ORDER BY extracted_at, current_price_vnd) AS close_vnd
    FROM priced_readings GROUP BY ALL)
SELECT *, min(low_vnd) OVER (PARTITION BY title ORDER BY price_day RANGE INTERVAL 29 DAYS PRECEDING) AS low_30d_vnd
FROM days
