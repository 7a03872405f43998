SELECT category, total_market_supply, held_count AS library_owned_count,
    open_gap + bought_count AS collection_gap_volume
FROM live_category_gaps
