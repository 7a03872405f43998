SELECT md5(author) AS author_id, author AS author_name FROM clean_books GROUP BY author
