SELECT DISTINCT capture_id, entry_id, domain, url, fetched_at, ingested_at, status, error, final_url,
  elapsed_ms, headers, body
FROM crawl_captures
