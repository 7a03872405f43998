FROM pending_urls
