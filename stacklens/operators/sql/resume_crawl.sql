SELECT d.entry_id, d.root_domain
FROM domain_list d
WHERE NOT EXISTS (SELECT 1 FROM crawl_captures c WHERE c.entry_id = d.entry_id)
