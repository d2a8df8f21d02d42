"""From crawled documents to token ids for training, stage by stage.

Every stage gets the documents that the one before kept.  All but the last
return them with unchanged columns; each result is written before the next
stage reads it, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stacklens.llm import byte_bpe, decontamination, exact_dedup, near_duplicates, queries, toxicity
from stacklens.llm.storage import read_table, without, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    scored = toxicity.score_documents(docs, queries.toxicity_model(spark, sf_dir))
    return without(docs, scored.filter(F.col("score") >= queries.TOXIC_SCORE), "pipeline")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the one with the largest id."""
    return without(docs, exact_dedup.exact_duplicates(docs).filter("not kept"), "pipeline")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return without(docs, near_duplicates.near_duplicates(docs).filter("doc_id != component_id"), "pipeline")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    leaks = decontamination.benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, leaks, "pipeline")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, ids (packed unsigned 32-bit, little-endian).

    They are written here, in small batches: the default ones of whole texts
    and their ids take much memory beside what the earlier stages left.
    """
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    n_tokens = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    return written(byte_bpe.encode_documents(docs, tokens).select("doc_id", n_tokens, "ids"), "pipeline")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
