WITH gains AS (
    SELECT title, first(review_count ORDER BY extracted_at, review_count DESC) AS first_reviews,
        last(review_count ORDER BY extracted_at, review_count) AS last_reviews,
        last_reviews - first_reviews AS review_gain
    FROM book_observations
    WHERE review_count > 0 AND extracted_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00'
        AND extracted_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY title)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY review_gain DESC, title)::INT AS rank, gains.*
FROM gains JOIN master_catalog USING (title)
WHERE review_gain > 0 AND category IS NOT NULL QUALIFY rank <= 10
