SELECT entry_id, root_domain, reason IS NULL AS valid, reason
FROM (
  SELECT entry_id, root_domain,
    CASE WHEN root_domain IS NULL THEN 'null'
         WHEN root_domain = '' THEN 'empty'
         WHEN root_domain <> regexp_replace(root_domain, '^\s+|\s+$', '', 'g') THEN 'whitespace'
         WHEN regexp_matches(root_domain, '[ \t/:@]') THEN 'bad_char'
         WHEN strpos(root_domain, '.') = 0 THEN 'no_dot'
         WHEN length(root_domain) > 253 THEN 'too_long'
    END AS reason
  FROM domain_list
)
