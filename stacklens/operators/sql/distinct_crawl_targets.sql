WITH v AS (
  SELECT * FROM domain_list
  WHERE root_domain IS NOT NULL AND root_domain <> ''
    AND root_domain = regexp_replace(root_domain, '^\s+|\s+$', '', 'g')
    AND NOT regexp_matches(root_domain, '[ \t/:@]')
    AND strpos(root_domain, '.') > 0
    AND length(root_domain) <= 253
)
SELECT regexp_replace(lower(root_domain), '\.$', '') AS domain,
  count(*) AS n_entries,
  first(entry_id ORDER BY added_at, entry_id) AS first_entry_id,
  list_sort(list(DISTINCT list_name)) AS lists,
  min(list_rank) AS best_rank
FROM v GROUP BY 1
