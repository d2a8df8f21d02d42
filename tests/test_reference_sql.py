"""Spark queries against their DuckDB reference SQL, on real and odd tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from stacklens.plans import jobs, reports
from stacklens.sql import reference_sql

TABLES = ["domain_list", "crawl_captures", "signature_rules", "tech_implies", "verified_stacks"]
SQL = reference_sql()
RUNNERS = {name: getattr(reports, name, None) or getattr(jobs, name) for name in SQL}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(SQL[name]).fetchall()
    got = RUNNERS[name](spark, folder).collect()
    assert _rows(got) == _rows(expected)
