WITH c AS (
  SELECT DISTINCT capture_id, regexp_replace(lower(domain), '\.$', '') AS domain, status, error, fetched_at
  FROM crawl_captures WHERE domain IS NOT NULL
)
SELECT domain,
  count(*) AS n_attempts,
  count(*) FILTER (WHERE error IS NULL AND status BETWEEN 200 AND 299) AS n_success,
  count(*) FILTER (WHERE error IS NULL AND status IS NOT NULL AND status NOT BETWEEN 200 AND 299) AS n_http_error,
  count(*) FILTER (WHERE error = 'timeout') AS n_timeout,
  count(*) FILTER (WHERE error IS NOT NULL AND error <> 'timeout') AS n_other_error,
  max(fetched_at) AS last_fetched_at
FROM c GROUP BY domain
