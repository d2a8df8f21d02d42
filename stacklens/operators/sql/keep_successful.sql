SELECT DISTINCT capture_id, entry_id, domain, url, fetched_at, status, headers, body
FROM crawl_captures
WHERE error IS NULL AND status BETWEEN 200 AND 299
