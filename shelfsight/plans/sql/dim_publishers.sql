SELECT md5(publisher) AS publisher_id, publisher AS publisher_name FROM clean_books GROUP BY publisher
