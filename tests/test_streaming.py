"""Streaming jobs with stops and restarts equal the batch answers."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stacklens.functions.keys import domain_key
from stacklens.operators import detect
from stacklens.operators.crawl import utc_hour
from stacklens.sources import read_captures, read_rules
from stacklens.streaming import jobs as sj


@pytest.fixture(scope="module")
def arrivals(data_dir, tmp_path_factory):
    """The sf0.01 captures cut into five files, newest rows first, the last
    one re-delivering copies of rows that arrived earlier."""
    src = os.path.join(data_dir, "sf0.01", "crawl_captures.parquet")
    table = pq.read_table(src).sort_by([("ingested_at", "descending")])
    staged = tmp_path_factory.mktemp("staged")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    files = []
    for i in range(4):
        path = staged / f"part-{i}.parquet"
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        files.append(path)
    copies = staged / "part-4.parquet"
    pq.write_table(table.slice(0, 40), copies)
    files.append(copies)
    return files


def _feed(files, inbox):
    for f in files:
        shutil.copy(f, inbox / f.name)


def test_incremental_stacks_restart_equals_batch(spark, data_dir, arrivals, tmp_path):
    rules = read_rules(spark, os.path.join(data_dir, "sf0.01"))
    inbox, out, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    inbox.mkdir()
    _feed(arrivals[:2], inbox)
    sj.incremental_stacks(spark, str(inbox), rules, out, ckpt)
    first = spark.read.parquet(out).count()
    _feed(arrivals[2:], inbox)
    sj.incremental_stacks(spark, str(inbox), rules, out, ckpt)
    sj.incremental_stacks(spark, str(inbox), rules, out, ckpt)
    got = sorted((r.capture_id, r.domain, tuple(r.technologies)) for r in spark.read.parquet(out).collect())
    batch = detect.technology_stacks(read_captures(spark, os.path.join(data_dir, "sf0.01")), rules)
    expected = sorted((r.capture_id, r.domain, tuple(r.technologies)) for r in batch.collect())
    assert 0 < first < len(expected)
    assert got == expected


def test_streaming_aggregates_restart_equal_batch(spark, data_dir, arrivals, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    rules = read_rules(spark, folder)
    inbox = tmp_path / "in"
    inbox.mkdir()
    runs = {
        "outcomes": lambda o, c: sj.hourly_fetch_outcomes(spark, str(inbox), o, c),
        "techs": lambda o, c: sj.hourly_technology_counts(spark, str(inbox), rules, o, c),
        "first": lambda o, c: sj.first_detections(spark, str(inbox), rules, o, c),
    }
    layouts = {
        "outcomes": (["window_start", "outcome"], ["n_captures"]),
        "techs": (["window_start", "technology"], ["n_captures"]),
        "first": (["domain", "technology"], ["capture_id", "fetched_at"]),
    }
    for step, batch_files in enumerate((arrivals[:2], arrivals[2:4], arrivals[4:])):
        _feed(batch_files, inbox)
        for name, run in runs.items():
            run(str(tmp_path / name), str(tmp_path / f"ckpt-{name}"))
            if step < 2:
                sj.compact_upserts(spark, str(tmp_path / name), *layouts[name])

    caps = read_captures(spark, folder)
    outcome = F.coalesce(F.col("error"), F.col("status").cast("string"), F.lit("unknown"))
    exp_outcomes = (
        caps.groupBy(utc_hour(F.col("fetched_at")).alias("window_start"), outcome.alias("outcome"))
        .agg(F.count_distinct("capture_id").alias("n"))
    )
    stacked = detect.stacks(caps, rules, keep=("capture_id", "domain", "fetched_at"))
    exp_techs = (
        stacked.select(utc_hour(F.col("fetched_at")).alias("window_start"), F.explode("technologies").alias("t"))
        .groupBy("window_start", "t").agg(F.count(F.lit(1)).alias("n"))
    )
    exp_first = (
        stacked.select(domain_key(F.col("domain")).alias("d"), F.explode("technologies").alias("t"),
                       F.struct("fetched_at", "capture_id").alias("f"))
        .groupBy("d", "t").agg(F.min("f").alias("f"))
        .select("d", "t", "f.capture_id", "f.fetched_at")
    )

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    got_outcomes = sj.read_upserts(spark, str(tmp_path / "outcomes"), ["window_start", "outcome"], ["n_captures"])
    got_techs = sj.read_upserts(spark, str(tmp_path / "techs"), ["window_start", "technology"], ["n_captures"])
    got_first = sj.read_upserts(spark, str(tmp_path / "first"), ["domain", "technology"], ["capture_id", "fetched_at"])
    assert rows(got_outcomes) == rows(exp_outcomes)
    assert rows(got_techs) == rows(exp_techs)
    assert rows(got_first) == rows(exp_first)
