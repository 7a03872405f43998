SELECT category, count(*) AS book_count, count(*) / sum(count(*)) OVER () AS share
FROM master_catalog WHERE category IS NOT NULL GROUP BY category
