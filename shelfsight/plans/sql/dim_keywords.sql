SELECT md5(keyword) AS keyword_id, keyword AS keyword_name FROM keyword_mentions GROUP BY keyword
