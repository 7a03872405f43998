SELECT category, count(*) AS total_market_supply, count(*) FILTER (held) AS held_count,
    count(*) FILTER (bought AND NOT held) AS bought_count, total_market_supply - held_count - bought_count AS open_gap
FROM stocked_catalog WHERE category IS NOT NULL GROUP BY category
