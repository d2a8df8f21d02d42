WITH spelling AS (
  SELECT lower(technology) AS tkey, min(technology) AS canonical FROM signature_rules GROUP BY 1
),
l AS (
  SELECT regexp_replace(lower(regexp_replace(domain, '^\s+|\s+$', '', 'g')), '\.$', '') AS domain,
    regexp_replace(technology, '^\s+|\s+$', '', 'g') AS typed, present, checked_at, label_id
  FROM verified_stacks
),
named AS (
  SELECT l.*, coalesce(s.canonical, l.typed) AS technology
  FROM l LEFT JOIN spelling s ON s.tkey = lower(l.typed)
),
chosen AS (
  SELECT domain, technology,
    first(present ORDER BY checked_at DESC, label_id DESC) FILTER (WHERE present IS NOT NULL) AS present,
    first(checked_at ORDER BY checked_at DESC, label_id DESC) FILTER (WHERE present IS NOT NULL) AS checked_at,
    count(*) AS n_checks
  FROM named GROUP BY 1, 2
)
SELECT c.domain, c.technology, c.present, c.checked_at, c.n_checks,
  (SELECT count(*) FROM named n
   WHERE n.domain = c.domain AND n.technology = c.technology
     AND n.present IS NOT NULL AND n.present <> c.present) AS n_conflicts
FROM chosen c
WHERE c.present IS NOT NULL
