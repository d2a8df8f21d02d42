"""Structured Streaming over a folder of arriving capture files.

All streams read Parquet files with the declared captures schema, a bounded
amount of data per micro-batch, and keep their progress in a checkpoint, so
a stopped query resumes where it left off without losing or repeating rows.

* Stacks are appended to a Parquet file sink (exactly-once through the sink's
  commit log); re-delivered copies are dropped by ``capture_id``, however late
  they come.
* Aggregates run in update mode and are upserted per micro-batch into a table
  of epoch folders (re-running an epoch overwrites its own folder); the
  current value of a key is the one in its latest epoch.

Files may arrive in any order: no stream has a time limit, so no row is ever
too late.  The price is state for every capture id, which belongs in the
RocksDB state store on large crawls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stacklens.functions.keys import domain_key, outcome
from stacklens.operators import detect
from stacklens.storage import run_dir
from stacklens.schemas import CAPTURES

# Input of one micro-batch; a larger file is a batch of its own.
BATCH_BYTES = 8 << 30


def capture_stream(spark: SparkSession, captures_path: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Stream the files of a captures folder (a single file is streamed as one)."""
    reader = spark.readStream.schema(CAPTURES).option("maxBytesPerTrigger", max_bytes_per_trigger)
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(captures_path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        parent = os.path.dirname(captures_path.rstrip("/"))
        name = os.path.basename(captures_path.rstrip("/"))
        return reader.option("basePath", parent).parquet(os.path.join(parent, name[:-1] + "[" + name[-1] + "]"))
    return reader.parquet(captures_path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def incremental_stacks(
    spark: SparkSession,
    captures_dir: str,
    rules: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> None:
    """Process every capture file not yet processed and append its stacks."""
    stream = capture_stream(spark, captures_dir, max_bytes_per_trigger)
    stacked = detect.stacks(stream, rules, keep=("capture_id", "domain"), dedupe=False)
    unique = stacked.dropDuplicates(["capture_id"])
    query = (
        unique.select("capture_id", "domain", "technologies")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_dir)
    )
    _run(query)


def _upsert_sink(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"epoch={epoch_id:012d}"))

    return write


def _latest_compaction(spark: SparkSession, path: str) -> tuple[str, int] | None:
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_compact"))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = sorted(
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(root)
        if st.getPath().getName().startswith("upto=")
        and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    if not done:
        return None
    return os.path.join(path, "_compact", f"upto={done[-1]:012d}"), done[-1]


def read_upserts(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current rows of an epoch-folder upsert table: each key at its latest epoch.

    When the table has been compacted, the newest compacted state stands for
    every epoch up to its own, and only later epoch folders are read (the
    ``epoch`` partition filter prunes the rest).
    """
    table = spark.read.parquet(path)
    base = _latest_compaction(spark, path)
    if base is not None:
        base_path, upto = base
        table = table.where(F.col("epoch") > upto).unionByName(
            spark.read.parquet(base_path).withColumn("epoch", F.lit(upto).cast(table.schema["epoch"].dataType))
        )
    latest = F.max_by(F.struct(*values), F.col("epoch"))
    return table.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


def compact_upserts(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> str | None:
    """Write the table's current rows as a compacted base covering every epoch so far.

    The base lives under ``_compact`` (ignored by Spark's file listing), is
    written completely before it is used, and nothing is deleted, so a
    stream may keep appending epochs while compaction runs.
    """
    epochs = spark.read.parquet(path).select(F.max("epoch")).first()[0]
    if epochs is None:
        return None
    base = _latest_compaction(spark, path)
    if base is not None and base[1] >= int(epochs):
        return base[0]
    target = os.path.join(path, "_compact", f"upto={int(epochs):012d}")
    read_upserts(spark, path, keys, values).write.mode("overwrite").parquet(target)
    return target


def _run_update(agg: DataFrame, path: str, checkpoint_dir: str) -> None:
    query = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_upsert_sink(path))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def hourly_fetch_outcomes(
    spark: SparkSession, captures_dir: str, out_dir: str, checkpoint_dir: str,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> None:
    """Attempts per UTC hour of fetch time and outcome, copies counted once."""
    rows = (
        capture_stream(spark, captures_dir, max_bytes_per_trigger)
        .select("capture_id", "fetched_at", outcome(F.col("status"), F.col("error")).alias("outcome"))
        .dropDuplicates(["capture_id"])
    )
    agg = rows.groupBy(F.window("fetched_at", "1 hour"), "outcome").agg(F.count(F.lit(1)).alias("n_captures"))
    _run_update(agg.select(F.col("window.start").alias("window_start"), "outcome", "n_captures"), out_dir, checkpoint_dir)


def hourly_technology_counts(
    spark: SparkSession, captures_dir: str, rules: DataFrame, out_dir: str, checkpoint_dir: str,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> None:
    """Successful captures per UTC hour of fetch time and detected technology."""
    stream = capture_stream(spark, captures_dir, max_bytes_per_trigger)
    stacked = (
        detect.stacks(stream, rules, keep=("capture_id", "domain", "fetched_at"), dedupe=False)
        .dropDuplicates(["capture_id"])
    )
    agg = (
        stacked.select("fetched_at", F.explode("technologies").alias("technology"))
        .groupBy(F.window("fetched_at", "1 hour"), "technology")
        .agg(F.count(F.lit(1)).alias("n_captures"))
    )
    _run_update(
        agg.select(F.col("window.start").alias("window_start"), "technology", "n_captures"), out_dir, checkpoint_dir
    )


def first_detections(
    spark: SparkSession, captures_dir: str, rules: DataFrame, out_dir: str, checkpoint_dir: str,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> None:
    """First capture (least fetched_at, then capture id) per domain key and technology.

    The per-key minimum is kept in streaming state across batches; a late row
    with an earlier fetch time replaces the earlier answer, copies change nothing.
    """
    stream = capture_stream(spark, captures_dir, max_bytes_per_trigger)
    stacked = detect.stacks(stream, rules, keep=("capture_id", "domain", "fetched_at"), dedupe=False)
    agg = (
        stacked.select(
            domain_key(F.col("domain")).alias("domain"),
            F.explode("technologies").alias("technology"),
            F.struct("fetched_at", "capture_id").alias("first"),
        )
        .groupBy("domain", "technology")
        .agg(F.min("first").alias("first"))
        .select("domain", "technology", "first.capture_id", "first.fetched_at")
    )
    _run_update(agg, out_dir, checkpoint_dir)


# --- entry points over a folder of tables -------------------------------------------


def _source(tables_dir: str) -> str:
    return os.path.join(tables_dir, "crawl_captures.parquet")


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stacklens.sources import read_rules

    return read_rules(spark, tables_dir)


def incremental_stacks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "incremental_stacks")
    out, ckpt = os.path.join(base, "stacks"), os.path.join(base, "checkpoint")
    incremental_stacks(spark, _source(tables_dir), _rules(spark, tables_dir), out, ckpt)
    return spark.read.parquet(out)


def streaming_fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "streaming_fetch_outcomes")
    out, ckpt = os.path.join(base, "counts"), os.path.join(base, "checkpoint")
    hourly_fetch_outcomes(spark, _source(tables_dir), out, ckpt)
    return read_upserts(spark, out, ["window_start", "outcome"], ["n_captures"])


def streaming_hourly_technology_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "streaming_hourly_technology_counts")
    out, ckpt = os.path.join(base, "counts"), os.path.join(base, "checkpoint")
    hourly_technology_counts(spark, _source(tables_dir), _rules(spark, tables_dir), out, ckpt)
    return read_upserts(spark, out, ["window_start", "technology"], ["n_captures"])


def streaming_first_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "streaming_first_detections")
    out, ckpt = os.path.join(base, "first"), os.path.join(base, "checkpoint")
    first_detections(spark, _source(tables_dir), _rules(spark, tables_dir), out, ckpt)
    return read_upserts(spark, out, ["domain", "technology"], ["capture_id", "fetched_at"])
