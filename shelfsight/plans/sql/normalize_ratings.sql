SELECT title, extracted_at, raw_rating, round(
    try_cast(raw_rating::VARCHAR AS DECIMAL(30, 18))
        * CASE WHEN raw_rating > 10 THEN 0.05 WHEN raw_rating > 5 THEN 0.5 ELSE 1.0 END, 1)::DOUBLE AS rating_score
FROM (SELECT title, extracted_at, rating_score AS raw_rating FROM book_observations)
