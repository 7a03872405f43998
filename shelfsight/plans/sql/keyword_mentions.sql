FROM (SELECT title, unnest(keywords) AS keyword FROM clean_books) WHERE keyword IS NOT NULL
