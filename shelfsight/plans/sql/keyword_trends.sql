WITH debuts AS (
    SELECT title, date_trunc('month', min(extracted_at) AT TIME ZONE 'UTC')::DATE AS month_start
    FROM book_observations WHERE extracted_at IS NOT NULL GROUP BY title),
counts AS (
    SELECT month_start, keyword, count(DISTINCT title) AS book_count
    FROM debuts JOIN keyword_mentions USING (title) GROUP BY ALL)
SELECT now.month_start,
    row_number() OVER (PARTITION BY now.month_start ORDER BY now.book_count DESC, now.keyword)::INT AS rank,
    now.keyword, now.book_count, coalesce(earlier.book_count, 0) AS previous_count
FROM counts now
LEFT JOIN counts earlier ON earlier.keyword = now.keyword AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
QUALIFY rank <= 20
