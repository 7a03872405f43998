WITH works AS (
    FROM stocked_catalog JOIN edition_groups USING (title)
    QUALIFY NOT bool_or(held OR bought) OVER (PARTITION BY group_title)
        AND 1 = row_number() OVER (PARTITION BY group_title ORDER BY is_bestseller DESC, review_count DESC, title))
SELECT row_number() OVER (ORDER BY is_bestseller DESC, review_count DESC, title)::INT AS rank,
    title, author_name, category, review_count, is_bestseller, group_size AS edition_count
FROM works QUALIFY rank <= 100
