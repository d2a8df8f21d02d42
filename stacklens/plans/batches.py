"""Crawling a domain list in small committed batches.

The plan of batches is stored before the first request.  Each batch writes its
responses, with the stack of each, into a folder of its own; the end of that
write commits it.  A crawl that was stopped goes on with the batches that
are not committed, so no row of a committed batch is requested again, and what
a broken attempt left behind is never read.  A batch reads its own requests
alone and is one write, so the time of a crawl grows with its list.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stacklens import sources as src
from stacklens.operators import crawl, detect, fetch
from stacklens.plans.jobs import list_dirs, path_exists
from stacklens.schemas import CAPTURES
from stacklens.storage import run_dir

#: Turns request rows (entry_id, domain, url, error, batch) into captures, one for each.
Fetch = Callable[[DataFrame], DataFrame]

_REQUESTS = "entry_id bigint, domain string, url string, error string, batch bigint"


def _finished(spark: SparkSession, folder: str, table: str) -> list[str]:
    """The sub-folders of ``folder`` whose ``table`` was written to the end."""
    return [name for name in list_dirs(spark, folder) if path_exists(spark, os.path.join(folder, name, table, "_SUCCESS"))]


def plan_requests(domain_list: DataFrame, out_dir: str, batch_size: int = 1000, per_host: int = 2) -> DataFrame:
    """The stored requests (entry_id, domain, url, error, batch), planned when there is no finished plan yet."""
    spark, folder = domain_list.sparkSession, os.path.join(out_dir, "plans")
    if not _finished(spark, folder, "requests"):
        planned = crawl.plan_fetch_batches(domain_list, batch_size, per_host)
        requests = crawl.build_requests(domain_list).join(planned, "entry_id")
        # A folder a batch, so that reading one batch opens no file of the others.
        requests.repartition("batch").write.partitionBy("batch").parquet(os.path.join(folder, uuid.uuid4().hex, "requests"))
    return spark.read.schema(_REQUESTS).parquet(os.path.join(folder, _finished(spark, folder, "requests")[0], "requests"))


def crawl_batches(
    domain_list: DataFrame,
    rules: DataFrame,
    out_dir: str,
    fetch_rows: Fetch = fetch.fetch_pages,
    batch_size: int = 1000,
    per_host: int = 2,
    max_batches: int | None = None,
) -> int:
    """Crawl the open batches of the list below ``out_dir`` and return how many are left.

    A batch has at most ``batch_size`` rows and ``per_host`` of one host.
    ``max_batches`` ends the run after that many batches; calling again with
    the same folder goes on from there.
    """
    spark = domain_list.sparkSession
    plan = plan_requests(domain_list, out_dir, batch_size, per_host)
    folder = os.path.join(out_dir, "batches")
    done = {int(name.split("-")[0]) for name in _finished(spark, folder, "responses")}
    todo = sorted({r.batch for r in plan.select("batch").distinct().collect()} - done)  # one number a batch
    now = todo[:max_batches]
    with_stacks = detect.stack_finder(rules)
    for batch in now:
        responses = fetch_rows(plan.where(F.col("batch") == batch)).select(*[f.name for f in CAPTURES.fields])
        with_stacks(responses).write.parquet(os.path.join(folder, f"{batch}-{uuid.uuid4().hex}", "responses"))
    return len(todo) - len(now)


def crawl_results(domain_list: DataFrame, out_dir: str) -> DataFrame:
    """(entry_id, domain, batch, status, error, technologies) of all committed batches.

    List rows from which no request can be built are there as error rows.
    ``technologies`` is null unless the response was successful.
    """
    spark, folder = domain_list.sparkSession, os.path.join(out_dir, "batches")
    schema = "entry_id bigint, domain string, status int, error string, technologies array<string>"
    invalid = crawl.build_requests(domain_list).where(F.col("error").isNotNull()).select(
        "entry_id", "domain", *[F.lit(None).cast(kind).alias(name) for name, kind in (("batch", "bigint"), ("status", "int"))],
        "error", F.lit(None).cast("array<string>").alias("technologies"),
    )
    paths = [os.path.join(folder, name, "responses") for name in _finished(spark, folder, "responses")]
    if not paths:
        return invalid
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d+)-[0-9a-f]{32}/responses/[^/]*$", 1).cast("bigint")
    crawled = spark.read.schema(schema).parquet(*paths).select("entry_id", "domain", batch.alias("batch"), "status", "error", "technologies")
    return crawled.unionByName(invalid)


def crawl_in_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl the domain list from the stored captures: stop after the first batch, restart and finish."""
    domain_list, rules = src.read_domain_list(spark, tables_dir), src.read_rules(spark, tables_dir)
    out_dir = run_dir(spark, "crawl_in_batches")
    archive = fetch.from_archive_by_batch(src.read_captures(spark, tables_dir), plan_requests(domain_list, out_dir))
    if crawl_batches(domain_list, rules, out_dir, archive, max_batches=1):
        crawl_batches(domain_list, rules, out_dir, archive)
    return crawl_results(domain_list, out_dir)
