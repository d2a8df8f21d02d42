"""Small column expressions shared by many jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def domain_key(domain: Column) -> Column:
    """Grouping key of a domain: lower-cased, one trailing dot removed."""
    return F.regexp_replace(F.lower(domain), r"\.\z", "")


def is_success(status: Column, error: Column) -> Column:
    """A fetch that received a 2xx response.

    A plain conjunction of column predicates, so Parquet gets it as pushed
    filters (row groups without a 2xx status are skipped).  A null status
    gives null, which a filter drops and ``count(when(...))`` does not count.
    """
    return error.isNull() & status.between(200, 299)


def outcome(status: Column, error: Column) -> Column:
    """The error when there is one, else the status as text, else 'unknown'."""
    return F.coalesce(error, status.cast("string"), F.lit("unknown"))


def url_host(url: Column) -> Column:
    """Host of an absolute URL: text after '//' up to '/', '?', '#' or ':'."""
    return F.regexp_extract(url, r"^(?:https?:)?//([^/?#:]*)", 1)


def is_absolute(url: Column) -> Column:
    return url.startswith("http://") | url.startswith("https://") | url.startswith("//")
