SELECT facet, facet_value, count(*) AS book_count
FROM (
    SELECT unnest(['category', 'author', 'publisher', 'title']) AS facet,
        unnest([category, author_name, publisher_name, title]) AS facet_value
    FROM master_catalog)
WHERE facet_value IS NOT NULL GROUP BY ALL
