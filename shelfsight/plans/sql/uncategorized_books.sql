SELECT md5(title) AS book_id, title, overview
FROM clean_books ANTI JOIN book_categories ON book_categories.book_id = md5(title)
WHERE length(overview) > 0
