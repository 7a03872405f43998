WITH steps AS (
    SELECT DISTINCT url, status, discovered_at,
        list_position(['UNVISITED', 'IN_PROGRESS', 'FAILED', 'VISITED'], status) AS stage
    FROM crawl_frontier WHERE discovered_at IS NOT NULL AND stage IS NOT NULL)
SELECT url, discovered_at AS claimed_at, if(lead(stage) OVER life > 2, lead(status) OVER life, 'UNFINISHED') AS outcome,
    if(lag(stage) OVER life = 1, epoch(discovered_at - lag(discovered_at) OVER life), NULL) AS wait_seconds,
    if(lead(stage) OVER life > 2, epoch(lead(discovered_at) OVER life - discovered_at), NULL) AS work_seconds
FROM steps
WINDOW life AS (PARTITION BY url ORDER BY discovered_at, stage)
QUALIFY stage = 2
