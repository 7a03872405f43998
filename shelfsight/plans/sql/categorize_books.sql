WITH mentions AS (
    SELECT book_id, title, unnest(regexp_extract_all(title || ' ' || overview, '[\p{L}\p{M}\p{Nd}]+')) AS word
    FROM uncategorized_books),
weights AS (SELECT DISTINCT * FROM rule_terms WHERE kind = 'subject' AND weight > 0)
SELECT book_id, title, udc_code, udc_name, sum(weight)::BIGINT AS score,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS categorized_at
FROM mentions JOIN weights ON term = lower(word) JOIN subject_classes ON udc_code = maps_to
GROUP BY book_id, title, udc_code, udc_name
QUALIFY 1 = row_number() OVER (PARTITION BY book_id ORDER BY score DESC, udc_code)
