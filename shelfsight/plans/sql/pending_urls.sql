SELECT url, domain, retry_count FROM frontier_state WHERE status = 'UNVISITED'
