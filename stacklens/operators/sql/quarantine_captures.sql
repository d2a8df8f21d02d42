WITH occ AS (SELECT capture_id, count(*) AS n FROM crawl_captures GROUP BY 1),
r AS (
  SELECT DISTINCT capture_id, status, error, fetched_at, ingested_at,
    headers IS NULL AS no_headers, body IS NULL AS no_body
  FROM crawl_captures
)
SELECT capture_id, 'duplicate_copy' AS reason, n - 1 AS n_rows FROM occ WHERE n > 1
UNION ALL SELECT capture_id, 'no_outcome', 1 FROM r WHERE status IS NULL AND error IS NULL
UNION ALL SELECT capture_id, 'conflicting_outcome', 1 FROM r WHERE status IS NOT NULL AND error IS NOT NULL
UNION ALL SELECT capture_id, 'bad_status', 1 FROM r WHERE status NOT BETWEEN 100 AND 599
UNION ALL SELECT capture_id, 'time_order', 1 FROM r WHERE ingested_at < fetched_at
UNION ALL SELECT capture_id, 'missing_payload', 1 FROM r WHERE status IS NOT NULL AND (no_headers OR no_body)
