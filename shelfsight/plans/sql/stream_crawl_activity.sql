SELECT coalesce(domain, 'unknown') AS domain,
    date_trunc('hour', discovered_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) FILTER (status = 'UNVISITED') AS queued, count(*) FILTER (status = 'IN_PROGRESS') AS claimed,
    count(*) FILTER (status = 'VISITED') AS visited, count(*) FILTER (status = 'FAILED') AS failed,
    count(*) - queued - claimed - visited - failed AS other, failed / nullif(visited + failed, 0) AS failure_rate
FROM (SELECT DISTINCT * FROM crawl_frontier WHERE discovered_at IS NOT NULL)
GROUP BY 1, 2
