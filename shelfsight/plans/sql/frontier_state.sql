SELECT *, count(*) OVER (PARTITION BY url) AS event_count, min(discovered_at) OVER (PARTITION BY url) AS first_seen_at
FROM crawl_frontier
QUALIFY 1 = row_number() OVER (
    PARTITION BY url
    ORDER BY discovered_at DESC, list_position(['VISITED', 'FAILED', 'IN_PROGRESS', 'UNVISITED'], status),
        retry_count DESC, domain DESC, status DESC, last_visited_at DESC)
