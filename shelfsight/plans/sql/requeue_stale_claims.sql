SELECT url, domain, 'UNVISITED' AS status, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS discovered_at,
    NULL::TIMESTAMPTZ AS last_visited_at, coalesce(retry_count, 0) AS retry_count, claim.discovered_at AS claimed_at
FROM frontier_state claim
WHERE claim.status = 'IN_PROGRESS' AND (claim.discovered_at >= TIMESTAMPTZ '2025-06-30 23:00:00+00') IS NOT TRUE
