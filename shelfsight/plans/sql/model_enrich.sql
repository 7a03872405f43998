WITH prompts AS (
    SELECT book_id, 'Book Title: ' || title || chr(10) || 'Book Overview: ' || overview AS prompt,
        length(prompt) % 10 AS digit
    FROM uncategorized_books)
SELECT book_id, prompt, if(digit = 0, '{}', '{"udc_code":"' || digit || '"}') AS reply_json, digit = 0 AS failed
FROM prompts
