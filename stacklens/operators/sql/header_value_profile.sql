WITH s AS (
  SELECT DISTINCT capture_id, regexp_replace(lower(domain), '\.$', '') AS dkey, headers FROM crawl_captures
  WHERE error IS NULL AND status BETWEEN 200 AND 299 AND headers IS NOT NULL
),
h AS (
  SELECT capture_id, dkey, unnest(headers) AS h, unnest(range(1, len(headers) + 1)) AS i FROM s
),
n AS (
  SELECT capture_id, dkey, lower(h.name) AS name, first(lower(h.value) ORDER BY i DESC) AS value
  FROM h WHERE h.name IS NOT NULL GROUP BY 1, 2, 3
)
SELECT name, regexp_extract(value, '^[^/ ]*', 0) AS product,
  count(DISTINCT capture_id) AS n_captures, count(DISTINCT dkey) AS n_domains
FROM n WHERE name IN ('server', 'x-powered-by') AND value IS NOT NULL
GROUP BY 1, 2
