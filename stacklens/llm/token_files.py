"""Token ids of a corpus as compressed files with random access.

The ids of each document, with an end id, form one zstandard frame, so a short
document can be read alone.  All frames share a dictionary trained on id
arrays, without which short frames hardly shrink.  Frames stand in ascending
document order in the blocks of a Parquet table (``blocks``): Spark commits
its files on any store and repeats a lost task.  A block row holds

* ``part`` and ``block``: its place in the order,
* ``dictionary``: the SHA-256 of the dictionary, kept in ``dictionary``,
* ``first_doc`` and ``last_doc``, by which a reader skips other blocks,
* ``doc_ids``, ``n_tokens`` and ``ends``: where each frame ends in ``frames``.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stacklens.llm.batches import kept, parts
from stacklens.llm.pieces import PieceEncoder, all_visible, flat
from stacklens.llm.storage import broadcast_up_to, texts, written

_BLOCKS = (
    "part int, block int, dictionary string, first_doc bigint, last_doc bigint, "
    "doc_ids array<bigint>, n_tokens array<bigint>, ends array<bigint>, frames binary"
)


def text_encoder(tokenizer_json: str) -> PieceEncoder:
    """A function from texts to packed ids, for a byte-level tokenizer file."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    merge = tokenizer.model.tokenize
    return PieceEncoder(lambda matches: flat([token.id for token in merge(match)] for match in all_visible(matches)))


def train_dictionary(docs: DataFrame, tokenizer_json: str, sample_docs: int = 500, size: int = 64 << 10) -> bytes:
    """A compression dictionary from the ids of about ``sample_docs`` documents.

    They are drawn evenly by a hash of the id.  With too few of them to train
    on, their ids themselves are the dictionary, which may then be empty.
    """
    import zstandard

    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    every = max(1, docs.count() // sample_docs)
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept(f"ids {version}", lambda: text_encoder(tokenizer_json))
        for part in parts(batches):
            yield pa.RecordBatch.from_arrays([pc.binary_slice(encode(part["text"]), 0, 2 * size)], ["ids"])

    samples = [bytes(row.ids) for row in texts(chosen).mapInArrow(run, "ids binary").collect() if row.ids]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _dictionary(data: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2, block_bytes: int = 4 << 20) -> None:
    """Encode every whole text and write the blocks and the dictionary below ``path``.

    A null or empty text becomes the end id alone.  The strings of special
    tokens are ordinary text.  ``path`` must be new.
    """
    spark = docs.sparkSession
    trained = train_dictionary(docs, tokenizer_json)
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, bytearray(trained))], "name string, content binary").write.parquet(f"{path}/dictionary")
    end = struct.pack("<I", end_id)
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encode = kept(f"ids {version}", lambda: text_encoder(tokenizer_json))
        compress = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(trained)).compress
        for number, part in enumerate(parts(batches, limit=block_bytes)):
            ids = [x + end for x in encode(part["text"]).to_pylist()]
            frames = list(map(compress, ids))
            doc_ids = part["doc_id"].to_pylist()
            row = {
                "part": TaskContext.get().partitionId(), "block": number, "dictionary": name,
                "first_doc": doc_ids[0], "last_doc": doc_ids[-1], "doc_ids": doc_ids,
                "n_tokens": [len(x) // 4 for x in ids], "ends": list(accumulate(map(len, frames))), "frames": b"".join(frames),
            }
            yield pa.RecordBatch.from_pylist([row], _arrow_schema())

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _BLOCKS).write.parquet(f"{path}/blocks")


def _arrow_schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("dictionary", pa.string()), ("first_doc", pa.int64()),
        ("last_doc", pa.int64()), ("doc_ids", longs), ("n_tokens", longs), ("ends", longs), ("frames", pa.binary()),
    ])


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """The stored documents: doc_id, start, n_tokens, ids (packed).

    ``start`` counts the ids of all documents before.  With ``doc_id``, only
    blocks that can hold that document are read.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    dictionaries = {r.name: bytes(r.content) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    sizes = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("size"))
    by_part = sizes.groupBy("part").agg(F.sum("size").alias("size")).orderBy("part").collect()  # one row a file
    before = accumulate([0, *(r.size for r in by_part)])
    first = spark.createDataFrame([(r.part, n) for r, n in zip(by_part, before)], "part int, part_start bigint")
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.withColumn("earlier", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .join(F.broadcast(first), "part")
        .select("part", "block", (F.col("part_start") + F.col("earlier")).alias("start"))
    )
    if doc_id is not None:
        blocks = blocks.filter((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        readers = {k: zstandard.ZstdDecompressor(dict_data=_dictionary(v)).decompress for k, v in dictionaries.items()}
        for batch in batches:
            for row in batch.to_pylist():
                read, frames = readers[row["dictionary"]], memoryview(row["frames"])
                ids = [read(frames[a:b]) for a, b in zip([0, *row["ends"]], row["ends"])]
                start = accumulate(row["n_tokens"], initial=row["start"])
                columns = [row["doc_ids"], [s for s, _ in zip(start, ids)], row["n_tokens"], ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    starts = broadcast_up_to(written(starts, "token_files"), 2_000_000)  # frames stay where they are read
    found = blocks.join(starts, ["part", "block"]).select("dictionary", "doc_ids", "n_tokens", "ends", "frames", "start")
    docs = found.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return docs if doc_id is None else docs.filter(F.col("doc_id") == doc_id)
