SELECT * EXCLUDE (current_price_vnd) REPLACE (row_number() OVER (ORDER BY rank)::INT AS rank)
FROM (FROM book_gaps ANTI JOIN owned_titles USING (title) ORDER BY rank LIMIT 50)
