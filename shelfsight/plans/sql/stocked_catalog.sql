SELECT *, (title IN (SELECT title FROM library_holdings)) IS TRUE AS held,
    title IN (SELECT title FROM owned_titles) AS bought
FROM master_catalog
