"""Exact duplicates through an extendible-hash index on shared files.

The index holds an entry per document: a 64-bit hash key, the SHA-256 digest
and the length of its text.  A directory maps leading bits of the key to
buckets; it doubles wherever a bucket would hold too many entries.  Each bucket
has one owner, which chains the entries of equal keys and compares their digest
bytes.  Copies within a batch are merged before they travel, so a text that
fills much of the corpus costs its owner one entry a batch.  Texts never leave
the task that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacklens.llm.storage import broadcast_up_to, texts, written


def depth_for(entries: int, capacity: int) -> int:
    """Bits of the key that the directory looks at.

    It doubles until evenly spread entries leave every slot at most half full.
    Then only copies of one text can overfill a slot, and no bit tells those apart.
    """
    depth = 0
    while entries * 2 > capacity << depth:
        depth += 1
    return depth


def directory(loads: dict[int, int], capacity: int, depth: int) -> list[int]:
    """The bucket of each slot, given the entries under every ``depth``-bit prefix.

    A bucket within ``capacity`` keeps all its slots; an overfull one is split
    by the next bit of the key.
    """
    sums = [loads.get(slot, 0) for slot in range(1 << depth)]
    before = [0]
    for load in sums:
        before.append(before[-1] + load)
    slots: list[int] = []
    waiting, bucket = [(0, 1 << depth)], 0
    while waiting:
        first, last = waiting.pop()
        if before[last] - before[first] > capacity and last - first > 1:
            middle = (first + last) // 2
            waiting += [(middle, last), (first, middle)]
        else:
            slots += [bucket] * (last - first)
            bucket += 1
    return slots


def _merge(entries: pd.DataFrame) -> pd.DataFrame:
    """Chain the entries of each key, comparing digest and length."""
    same = entries.groupby(["bucket", "key", "digest", "n_bytes"], sort=False, as_index=False)
    return same.agg(keep_id=("keep_id", "max"), group_size=("group_size", "sum"))


def exact_duplicates(docs: DataFrame, capacity: int = 100_000) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if their bytes are; a null text counts as empty.  The
    largest id of a group stays.  Columns besides ``doc_id`` and ``text`` are
    ignored.  ``capacity`` bounds the entries of a bucket, but for copies of
    one text, which are merged where they are read.
    """
    spark = docs.sparkSession
    entries = written(
        texts(docs).select(
            "doc_id",
            F.xxhash64("text").alias("key"),
            F.sha2("text", 256).alias("digest"),
            F.octet_length("text").alias("n_bytes"),
        ),
        "exact_dedup",
    )
    depth = depth_for(entries.count(), capacity)
    prefix = (F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0)).cast("int")
    loads = {r.slot: r["count"] for r in entries.groupBy(prefix.alias("slot")).count().collect()}
    slots = spark.createDataFrame(list(enumerate(directory(loads, capacity, depth))), "slot int, bucket int")
    placed = entries.withColumn("slot", prefix).join(F.broadcast(slots), "slot")

    def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pandas(_merge(batch.to_pandas()), preserve_index=False)

    schema = "bucket int, key bigint, digest string, n_bytes int, keep_id bigint, group_size bigint"
    merged = placed.select(
        "bucket", "key", "digest", "n_bytes", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size")
    ).mapInArrow(merge_copies, schema)
    groups = merged.groupBy("bucket").applyInPandas(_merge, schema).filter("group_size > 1")
    repeated = written(groups.select("key", "digest", "keep_id", "group_size"), "exact_dedup")
    return entries.join(broadcast_up_to(repeated, 500_000), ["key", "digest"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
