"""Best-fit packing of documents into training sequences under several capacities.

Every sequence has room for some tokens, some documents and some attention
cost (the sum of squared lengths).  Pieces are placed by falling length, each
into the sequence where it fits under every capacity and leaves the residual
vector with the smallest weighted norm.

A piece's place depends on its length alone, so sequences with equal residuals
are handled as one range and equal pieces as one count.  The plan is a short
table of runs, at most a few for each possible length, whatever the size of
the corpus.  Pieces find their place in it by their rank in the order of
lengths, which Spark computes with a distributed sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacklens.llm.batches import kept, parts
from stacklens.llm.storage import texts, written
from stacklens.llm.word_ids import WordEncoder


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, max_tokens: int = 4096) -> DataFrame:
    """The ids of every whole text, in pieces: doc_id, piece, start, length, ids (packed).

    ``end_id`` follows the ids of each document; a null or empty text is that
    id alone.  Only documents of more than ``max_tokens`` ids are cut.  Other
    columns are ignored, repeated rows give repeated pieces.
    """
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    end = np.uint32(end_id).astype("<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept(f"word ids {version}", lambda: WordEncoder(tokenizer_json))
        for part in parts(batches):
            doc_ids, starts, cut = [], [], []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                ids = encode(text) + end
                for start in range(0, len(ids), 4 * max_tokens):
                    doc_ids.append(doc_id)
                    starts.append(start // 4)
                    cut.append(ids[start : start + 4 * max_tokens])
            start = np.array(starts, np.int64)
            columns = [
                pa.array(doc_ids, pa.int64()), pa.array((start // max_tokens).astype(np.int32)), pa.array(start),
                pa.array([len(ids) // 4 for ids in cut], pa.int64()), pa.array(cut, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return texts(docs).mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def plan_runs(
    lengths: list[tuple[int, int]], capacity: tuple[float, float, float], weights: tuple[float, float, float]
) -> np.ndarray:
    """Where pieces go, by rank: rows of first rank, pieces a sequence, first sequence, offset, length.

    ``lengths`` holds (length, number of pieces) by falling length; a row
    counts from its first rank to that of the next row.
    """
    limits, weight = np.array(capacity, float), np.array(weights) / np.array(capacity, float) ** 2
    size = 3 * len(lengths) + 1
    left = np.full((size, 3), -1.0)  # residual capacities of each range of equal sequences
    first, many = np.zeros(size, np.int64), np.zeros(size, np.int64)
    ranges = sequences = rank = 0
    runs = []
    for length, count in lengths:
        need = np.array([length, 1, length * length], float)
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens fits into no sequence")
        while count:
            after = left[:ranges] - need
            norm = np.where((after >= 0).all(1), (after**2) @ weight, np.inf)
            best = int(norm.argmin()) if ranges else -1
            if best < 0 or norm[best] == np.inf:  # open as many new sequences as the rest can fill
                best, ranges = ranges, ranges + 1
                each = int((limits // need).min())
                left[best], first[best], many[best] = limits, sequences, -(-count // each)
                sequences += many[best]
            # The sequence that got a piece is now the fullest that fits, so it gets the next one too.
            each = int((left[best] // need).min())
            filled, rest = divmod(min(count, each * int(many[best])), each)
            offset = int(limits[0] - left[best, 0])
            runs.append((rank, each, first[best], offset, length))
            placed = filled * each + rest
            rank, count = rank + placed, count - placed
            untouched = many[best] - filled - (rest > 0)
            begin, state = first[best], left[best].copy()
            changed = [(begin, filled, each), (begin + filled, int(rest > 0), rest), (begin + filled + (rest > 0), untouched, 0)]
            for at, (start, n, pieces) in zip((best, ranges, ranges + 1), [c for c in changed if c[1]]):
                left[at], first[at], many[at] = state - pieces * need, start, n
                ranges = max(ranges, at + 1)
    return np.array(runs, np.int64).reshape(-1, 5)


def pack(
    pieces: DataFrame,
    max_tokens: int = 4096,
    max_docs: int | None = None,
    max_cost: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, where each lies without gaps.

    ``pieces`` needs doc_id, piece and length, and may carry other columns.
    ``max_docs`` bounds the pieces of a sequence and ``max_cost`` the sum of
    their squared lengths; without them only tokens are limited.  A piece
    that exceeds a capacity alone raises an error.
    """
    stored = written(pieces, "packing")
    counts = [(r.length, r["count"]) for r in stored.groupBy("length").count().collect()]  # a row for each possible length
    capacity = (max_tokens, max_docs or max_tokens, max_cost or max_tokens**2)
    runs = plan_runs(sorted(counts, reverse=True), capacity, weights)

    # Numbers rise with the partition in the upper and the row in the lower bits.
    ordered = stored.repartitionByRange(F.desc("length"), "doc_id", "piece").sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    numbered = written(ordered.withColumn("_number", F.monotonically_increasing_id()), "packing")
    sizes = numbered.groupBy(F.shiftright("_number", 33).alias("part")).count().orderBy("part").collect()  # a row for each partition
    before = np.zeros(sizes[-1].part + 2 if sizes else 1, np.int64)
    for row in sizes:
        before[row.part + 1] = row["count"]
    before, columns = np.cumsum(before), stored.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["_number"].to_numpy()
            rank = before[number >> 33] + (number & ((1 << 33) - 1))
            start, each, sequence, offset, length = runs[np.searchsorted(runs[:, 0], rank, "right") - 1].T
            turn, place = np.divmod(rank - start, each)
            found = batch.select(columns)
            yield found.append_column("sequence_id", pa.array(sequence + turn)).append_column("offset", pa.array(offset + place * length))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in stored.dtypes)
    return numbered.mapInArrow(run, f"{schema}, sequence_id bigint, offset bigint")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: sequence_id, n_tokens, ids (packed), from pieces with their ids."""
    placed = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(placed, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
