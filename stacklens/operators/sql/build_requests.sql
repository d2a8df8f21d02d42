WITH v AS (
  SELECT entry_id, root_domain,
    root_domain IS NOT NULL AND root_domain <> ''
    AND root_domain = regexp_replace(root_domain, '^\s+|\s+$', '', 'g')
    AND NOT regexp_matches(root_domain, '[ \t/:@]')
    AND strpos(root_domain, '.') > 0
    AND length(root_domain) <= 253 AS valid
  FROM domain_list
)
SELECT entry_id, root_domain AS domain,
  CASE WHEN valid THEN 'https://' || root_domain END AS url,
  CASE WHEN NOT valid THEN 'invalid_domain' END AS error
FROM v
