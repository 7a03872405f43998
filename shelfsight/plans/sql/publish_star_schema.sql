SELECT md5(publisher) AS publisher_id, publisher AS publisher_name, count(DISTINCT title) AS book_count,
    count(DISTINCT author) AS author_count, count(keyword) AS keyword_links, count(DISTINCT keyword) AS keyword_count
FROM clean_books LEFT JOIN keyword_mentions USING (title)
GROUP BY publisher
