SELECT search_name, category, count(*) AS book_count, count(*) / sum(count(*)) OVER (PARTITION BY search_name) AS share
FROM filter_catalog WHERE category IS NOT NULL GROUP BY search_name, category
