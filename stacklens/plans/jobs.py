"""End-to-end jobs that write tables: detection, exports, merges and upserts.

Each job reads its inputs with declared schemas, writes its outputs under a
folder it is given (by default a fresh folder under the shared checkpoint
directory, see :mod:`stacklens.storage`) and returns the written result
read back, so a caller never recomputes the expensive part.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stacklens import sources as src
from stacklens.operators import crawl, detect, extract, fetch, history
from stacklens.storage import broadcast_up_to, run_dir, written
from stacklens.schemas import CAPTURES

# --- files on shared storage -----------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


# --- detection job -----------------------------------------------------------------------


def write_jsonl(stacked: DataFrame, path: str) -> None:
    """Write one compact JSON object per stack row as text files."""
    detect.stacks_jsonl(stacked).select("line").write.mode("overwrite").text(path)


def detect_stacks_job(spark: SparkSession, captures_path: str, rules_path: str, out_dir: str) -> DataFrame:
    """Detect default stacks of stored captures; write Parquet and JSON Lines.

    Captures are read with the declared schema and filtered to successful
    fetches before any body is parsed.  Stacks are written once as Parquet;
    the JSON lines and the total are derived from that table, so pages are
    parsed a single time.  Re-running overwrites the same lines.
    """
    captures = spark.read.schema(CAPTURES).parquet(captures_path)
    rules = spark.read.schema(src.tables.TABLE_SCHEMAS["signature_rules"]).parquet(rules_path)
    stacks_path = os.path.join(out_dir, "stacks")
    detect.technology_stacks(captures, rules).write.mode("overwrite").parquet(stacks_path)
    stored = spark.read.parquet(stacks_path)
    write_jsonl(stored, os.path.join(out_dir, "jsonl"))
    total = detect.total_detections(stored).first()["total"]
    print(f"Total technologies detected: {total}")
    return stored


def detect_stacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "detect_stacks")
    return detect_stacks_job(
        spark, src.table_path(tables_dir, "crawl_captures"), src.table_path(tables_dir, "signature_rules"), out
    )


def total_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stacks, print ``Total technologies detected: N``, return the total row."""
    return detect.total_detections(detect_stacks(spark, tables_dir))


def export_stacks_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the JSON lines of all stacks and return (capture_id, line) as written."""
    out = run_dir(spark, "export_stacks_jsonl")
    stacked = detect.technology_stacks(src.read_captures(spark, tables_dir), src.read_rules(spark, tables_dir))
    lines = detect.stacks_jsonl(stacked)
    lines.write.mode("overwrite").parquet(os.path.join(out, "lines"))
    stored = spark.read.parquet(os.path.join(out, "lines"))
    stored.select("line").write.mode("overwrite").text(os.path.join(out, "jsonl"))
    return stored


# --- captures table: idempotent merge ------------------------------------------------


def merge_captures_into(spark: SparkSession, store: str, batch: DataFrame) -> int:
    """Upsert a batch of capture rows into the table at ``store``, keyed by capture_id.

    Copies inside the batch collapse to one row, and ids already stored are
    skipped (an anti-join on the id column alone), so merging any batch again
    adds nothing.  Returns the number of rows added.
    """
    fresh = extract.once_per_capture(batch.select(*[f.name for f in CAPTURES.fields]))
    before = 0
    if path_exists(spark, store):
        stored = spark.read.schema(CAPTURES).parquet(store)
        before = stored.count()
        # The store's file listing is fixed when it is read, so the files
        # this append adds are never part of its own anti-join.
        known = written(batch.select("capture_id").join(stored.select("capture_id"), "capture_id", "left_semi").distinct(), "merge_captures")
        fresh = fresh.join(broadcast_up_to(known, extract.MAX_REPEATED_IDS), "capture_id", "left_anti")
    fresh.select(*[f.name for f in CAPTURES.fields]).write.mode("append").parquet(store)
    return spark.read.schema(CAPTURES).parquet(store).count() - before


def ingestion_halves(captures: DataFrame) -> list[DataFrame]:
    """Two delivery batches split at the middle of the ingestion period."""
    bounds = captures.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    if bounds["lo"] is None:
        return [captures]
    mid = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    later = F.coalesce(F.col("ingested_at") > F.lit(mid), F.lit(True))  # rows without a time come last
    return [captures.where(~later), captures.where(later)]


def merge_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the capture table into a fresh store in delivery batches."""
    store = os.path.join(run_dir(spark, "merge_captures"), "captures")
    captures = src.read_captures(spark, tables_dir)
    for batch in ingestion_halves(captures):
        merge_captures_into(spark, store, batch)
    return spark.read.schema(CAPTURES).parquet(store)


# --- per-domain latest stacks: versioned upsert --------------------------------------

_LATEST_SCHEMA = "domain string, capture_id long, fetched_at timestamp, technologies array<string>"


def current_version(spark: SparkSession, root: str) -> str | None:
    done = [v for v in list_dirs(spark, root) if v.startswith("v=") and path_exists(spark, os.path.join(root, v, "_SUCCESS"))]
    return os.path.join(root, done[-1]) if done else None


def upsert_domain_stacks(spark: SparkSession, root: str, batch_stacks: DataFrame) -> str:
    """Merge a batch of stacks (with fetched_at) into the per-domain table.

    Every merge writes a new complete version next to the old one and the
    newest finished version is the table, so a failed merge never leaves a
    half-written table.  The merge is a ``max_by`` on (fetched_at,
    capture_id) per domain key, so re-merging a batch changes nothing and the
    order of batches does not matter.
    """
    current = current_version(spark, root)
    base = (
        spark.read.parquet(current)
        if current
        else spark.createDataFrame([], _LATEST_SCHEMA)
    )
    merged = history.merge_latest(base, batch_stacks)
    number = int(current.rsplit("=", 1)[1]) + 1 if current else 1
    target = os.path.join(root, f"v={number:06d}")
    merged.write.mode("overwrite").parquet(target)
    return target


def domain_stack_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the per-domain table from delivery batches."""
    root = os.path.join(run_dir(spark, "domain_stack_upsert"), "domain_stacks")
    captures = src.read_captures(spark, tables_dir)
    rules = src.read_rules(spark, tables_dir)
    for batch in ingestion_halves(captures):
        stacked = detect.stacks(batch, rules, keep=("capture_id", "domain", "fetched_at"))
        upsert_domain_stacks(spark, root, stacked)
    return spark.read.parquet(current_version(spark, root))


# --- capture validation ----------------------------------------------------------------


def quarantine_captures_job(spark: SparkSession, captures: DataFrame, out_dir: str) -> DataFrame:
    """Write clean captures and quarantined rows (with reasons); return the reasons."""
    reasons = crawl.quarantine_reasons(captures)
    reasons.write.mode("overwrite").parquet(os.path.join(out_dir, "reasons"))
    stored = spark.read.parquet(os.path.join(out_dir, "reasons"))
    crawl.quarantined_rows(captures).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantined"))
    crawl.clean_captures(captures).write.mode("overwrite").parquet(os.path.join(out_dir, "clean"))
    return stored


def quarantine_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "quarantine_captures")
    return quarantine_captures_job(spark, src.read_captures(spark, tables_dir), out)


# --- crawling ---------------------------------------------------------------------------


def crawl_job(spark: SparkSession, domain_list: DataFrame, out_dir: str, transport=None, **fetch_options) -> DataFrame:
    """Build requests, fetch them and write the captures table once."""
    requests = crawl.build_requests(domain_list)
    captures = fetch.fetch_pages(requests, transport=transport, **fetch_options)
    path = os.path.join(out_dir, "captures")
    captures.write.mode("overwrite").parquet(path)
    return spark.read.schema(CAPTURES).parquet(path)


def resume_job(spark: SparkSession, domain_list: DataFrame, captures_path: str, transport=None, **fetch_options) -> int:
    """Fetch only the list rows without an attempt and append their captures."""
    stored = spark.read.schema(CAPTURES).parquet(captures_path)
    attempted = stored.select("entry_id").where(F.col("entry_id").isNotNull())
    todo = domain_list.join(attempted, "entry_id", "left_anti")
    fetched = fetch.fetch_pages(crawl.build_requests(todo), transport=transport, **fetch_options)
    return merge_captures_into(spark, captures_path, fetched)


def crawl_and_detect_job(
    spark: SparkSession, domain_list: DataFrame, rules_path: str, out_dir: str, transport=None, **fetch_options
) -> DataFrame:
    """Read the list, fetch every domain, detect, write JSON lines, print the total."""
    crawl_job(spark, domain_list, out_dir, transport=transport, **fetch_options)
    return detect_stacks_job(spark, os.path.join(out_dir, "captures"), rules_path, out_dir)
