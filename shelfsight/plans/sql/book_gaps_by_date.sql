WITH dated AS (
    SELECT *, coalesce(
        try_strptime(publish_date, ['%Y-%m-%d', '%d/%m/%Y', '%m/%Y', 'Tháng %m %Y']),
        try_strptime(regexp_extract(publish_date, '\b\d{4}\b'), '%Y')) AS published
    FROM stocked_catalog WHERE NOT held)
SELECT row_number() OVER (ORDER BY is_bestseller DESC, review_count DESC, published DESC, title)::INT AS rank,
    title, author_name, category, publish_date, current_price_vnd, rating_score, review_count, is_bestseller
FROM dated QUALIFY rank <= 100
