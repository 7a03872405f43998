SELECT md5(title) AS book_id, md5(keyword) AS keyword_id FROM keyword_mentions
