SELECT row_number() OVER (ORDER BY collection_gap_volume DESC, category)::INT AS rank, category, collection_gap_volume
FROM category_gaps WHERE collection_gap_volume > 0 QUALIFY rank <= 10
