WITH c AS (
  SELECT DISTINCT capture_id, regexp_replace(lower(domain), '\.$', '') AS domain, status, error, fetched_at
  FROM crawl_captures WHERE domain IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY fetched_at DESC, capture_id DESC) AS rn FROM c
),
totals AS (
  SELECT domain, count(*) AS n_attempts,
    count(*) FILTER (WHERE error IS NULL AND status BETWEEN 200 AND 299) AS n_success
  FROM c GROUP BY domain
)
SELECT r.domain, r.capture_id AS last_capture_id, r.fetched_at AS last_fetched_at,
  coalesce(r.error, CAST(r.status AS VARCHAR)) AS last_outcome, t.n_attempts, t.n_success
FROM ranked r JOIN totals t USING (domain)
WHERE r.rn = 1
  AND (r.error IN ('timeout', 'connection_refused', 'tls_error')
       OR (r.error IS NULL AND r.status IN (429, 500, 502, 503, 504)))
