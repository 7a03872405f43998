SELECT md5(title) AS book_id, title, md5(author) AS author_id, md5(publisher) AS publisher_id,
    * EXCLUDE (title, author, publisher, keywords, extracted_at)
FROM clean_books
