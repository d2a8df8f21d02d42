SELECT entry_id, root_domain AS domain FROM domain_list
