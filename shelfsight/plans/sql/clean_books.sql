SELECT * REPLACE (
    coalesce(author, 'Unknown Author') AS author, coalesce(publisher, 'Unknown Publisher') AS publisher,
    coalesce(publish_date, 'Unknown Date') AS publish_date, coalesce(cover_type, 'Unknown Type') AS cover_type,
    coalesce(page_count, 0) AS page_count,
    coalesce(standard_price_vnd, 0) AS standard_price_vnd, coalesce(current_price_vnd, 0) AS current_price_vnd)
FROM newest_observations
