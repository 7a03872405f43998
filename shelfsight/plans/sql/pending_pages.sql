SELECT DISTINCT ON (url) pending_urls.*, fetched_at, fetch_id
FROM pending_urls LEFT JOIN product_pages USING (url)
ORDER BY fetched_at DESC, fetch_id DESC
