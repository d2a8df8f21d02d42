SELECT CAST(fetched_at AS DATE) AS fetch_date,
  coalesce(error, CAST(status AS VARCHAR), 'unknown') AS outcome,
  count(DISTINCT capture_id) AS n_captures,
  count(DISTINCT regexp_replace(lower(domain), '\.$', '')) AS n_domains
FROM crawl_captures
GROUP BY 1, 2
