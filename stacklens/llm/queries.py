"""Each operator applied to its table in a folder of Parquet tables.

Every function takes (spark, folder) and returns one row per document unless
it says otherwise.  Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stacklens.llm import (
    alignment, byte_bpe, decontamination, exact_dedup, language, near_duplicates, packing, personal_data, sharding, token_counts, token_files,
    toxicity,
)
from stacklens.llm.storage import read_table
from stacklens.storage import run_dir

#: Training jobs read the corpus in this many shards.
SHARDS = [f"shard-{n:03d}" for n in range(64)]

#: Documents that score at least this are toxic.
TOXIC_SCORE = 0.7


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _tokenizer_json(name: str) -> str:
    with open(_tokenizer(name), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text they decode to."""
    tokens = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(read_table(spark, folder, "documents"), tokens)
    return byte_bpe.decode_documents(encoded, tokens).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard that each document belongs to."""
    return sharding.with_shard(read_table(spark, folder, "documents").select("doc_id"), SHARDS)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compressed token ids, read it back and digest each document's ids."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, _tokenizer_json("byte_bpe_50k.json"))
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), _tokenizer_json("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model trained on three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.fit(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.SpanModel:
    """The span model trained on two thirds of the labelled documents."""
    return toxicity.fit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").filter(~_toxicity_held_out()))


def _toxicity_held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, and the spans that make it so."""
    scored = toxicity.score_documents(read_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select(
        "doc_id",
        _toxicity_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "spans",
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, a row for each document and item."""
    return decontamination.benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and disclosing terms of each document, by place."""
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    found = personal_data.find_spans(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < 4)

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{personal_data.KINDS[kind]}")

    return found.select("doc_id", *map(count, range(4)), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in training sequences of 4096 tokens; only tokens limit a sequence."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), _tokenizer_json("word_bpe_49k.json"), end_id=1)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in each document."""
    with open(_tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = alignment.align(read_table(spark, folder, "documents"), _tokenizer_json("byte_bpe_50k.json"), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return alignment.score_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
