WITH points AS (
    SELECT DISTINCT ON (title, extracted_at) title, extracted_at, current_price_vnd,
        5 * current_price_vnd::HUGEINT <= 4 * standard_price_vnd::HUGEINT AS deal
    FROM priced_readings WHERE standard_price_vnd > 0 ORDER BY current_price_vnd DESC, standard_price_vnd DESC),
numbered AS (
    SELECT *, sum((NOT deal)::INT) OVER (PARTITION BY title ORDER BY extracted_at DESC) AS spell FROM points)
SELECT title, min(extracted_at) AS started_at, max(extracted_at) FILTER (deal) AS last_seen_at,
    max(extracted_at) FILTER (NOT deal) AS ended_at, count(*) FILTER (deal) AS point_count,
    min(current_price_vnd) FILTER (deal) AS lowest_price_vnd
FROM numbered GROUP BY title, spell HAVING point_count > 0
