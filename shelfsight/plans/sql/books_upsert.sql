WITH first_load AS (
    SELECT title, max(extracted_at) AS stored_at FROM book_observations
    WHERE extracted_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND extracted_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    GROUP BY title)
SELECT clean_books.*,
    CASE WHEN stored_at IS NULL THEN 'inserted' WHEN extracted_at > stored_at THEN 'updated' ELSE 'unchanged' END
        AS change_kind
FROM clean_books LEFT JOIN first_load USING (title)
