SELECT page_id, url, html, fetched_at
FROM rate_pages
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
