"""Table sources: Parquet readers with declared schemas, catalogue files."""

from stacklens.sources.catalogs import read_rules_json, read_rules_yaml
from stacklens.sources.tables import (
    read_captures,
    read_domain_list,
    read_implies,
    read_labels,
    read_next_rules,
    read_redirects,
    read_reviewed_pages,
    read_rules,
    read_table,
    scan_domains,
    table_path,
)

__all__ = [
    "read_captures",
    "read_domain_list",
    "read_implies",
    "read_labels",
    "read_next_rules",
    "read_redirects",
    "read_reviewed_pages",
    "read_rules",
    "read_rules_json",
    "read_rules_yaml",
    "read_table",
    "scan_domains",
    "table_path",
]
