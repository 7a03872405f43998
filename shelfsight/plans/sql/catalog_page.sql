SELECT row_number() OVER (ORDER BY is_bestseller DESC, review_count DESC, title)::INT AS rank, *
FROM grid_rows QUALIFY rank <= 1000
