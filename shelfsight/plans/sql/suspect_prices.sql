WITH readings AS (
    SELECT title, extracted_at, standard_price_vnd, current_price_vnd,
        median(current_price_vnd) FILTER (current_price_vnd > 0) OVER (PARTITION BY title) AS median_price_vnd,
        count(*) FILTER (current_price_vnd > 0) OVER (PARTITION BY title) >= 3 AS trusted
    FROM book_observations WHERE title IS NOT NULL)
SELECT * EXCLUDE (trusted), CASE
    WHEN current_price_vnd <= 0 THEN 'not_positive'
    WHEN trusted AND current_price_vnd >= median_price_vnd * 10 THEN 'far_above_usual'
    WHEN trusted AND current_price_vnd <= median_price_vnd / 10 THEN 'far_below_usual'
    WHEN standard_price_vnd BETWEEN 1 AND current_price_vnd - 1 THEN 'above_list_price' END AS issue
FROM readings WHERE issue IS NOT NULL
