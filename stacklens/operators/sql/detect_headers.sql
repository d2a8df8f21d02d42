WITH s AS (
  SELECT DISTINCT capture_id, headers FROM crawl_captures
  WHERE error IS NULL AND status BETWEEN 200 AND 299
),
h AS (
  SELECT capture_id, unnest(headers) AS h, unnest(range(1, len(headers) + 1)) AS i FROM s
),
n AS (
  SELECT capture_id, lower(h.name) AS name, first(lower(h.value) ORDER BY i DESC) AS value
  FROM h WHERE h.name IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT ordinal, field, needle, technology FROM signature_rules WHERE catalog = 'builtin' AND vector = 'header')
SELECT n.capture_id, r.ordinal, r.technology
FROM n JOIN r ON n.name = r.field
WHERE contains(coalesce(n.value, ''), r.needle)
UNION
-- A missing header reads as '', so an empty needle fires on every capture.
SELECT s.capture_id, r.ordinal, r.technology
FROM s JOIN r ON r.needle = ''
