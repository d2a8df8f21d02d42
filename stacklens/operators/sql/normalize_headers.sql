WITH s AS (
  SELECT DISTINCT capture_id, headers FROM crawl_captures
  WHERE error IS NULL AND status BETWEEN 200 AND 299 AND headers IS NOT NULL
),
h AS (
  SELECT capture_id, unnest(headers) AS h, unnest(range(1, len(headers) + 1)) AS i FROM s
)
SELECT capture_id, lower(h.name) AS name, first(lower(h.value) ORDER BY i DESC) AS value
FROM h WHERE h.name IS NOT NULL
GROUP BY 1, 2
