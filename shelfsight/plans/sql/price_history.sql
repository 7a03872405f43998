SELECT title, current_price_vnd, extracted_at
FROM book_observations SEMI JOIN (FROM checkout_selection WHERE checked) USING (title)
