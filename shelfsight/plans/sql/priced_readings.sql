FROM book_observations WHERE title IS NOT NULL AND extracted_at IS NOT NULL AND current_price_vnd > 0
