"""Near duplicates: an exact Jaccard join on the rarest word shingles.

All shingles have one order, the rare ones first.  Two sets that are similar
enough share one of the first shingles of both, and how many of them count
follows from the size of each set alone.  Joining on these finds every such
pair, and passages that many documents share bring few candidates together.

Near copies share many shingles, which all bring the same documents together;
such documents meet once.  Candidates are compared by their sizes and a sketch
of single bits and then on their whole texts.  Only components are asked for, so
pairs that are already connected are not compared: each document first meets one
other, then the remaining ones, share by growing share.  What has many links in a
large group is connected by a small share of it, so links made do not grow with
its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stacklens.llm.batches import parts
from stacklens.llm.components import components
from stacklens.llm.storage import broadcast_up_to, texts, written
from stacklens.llm.words import BETWEEN_SPACES, Words, mix

#: Cells that count shingles over the corpus; only the order of shingles depends on them.
_CELLS = 1 << 18
_SLICES = 16
#: Words of two sketches that are compared first.
_FIRST_WORDS = 8
#: How many times as many documents are drawn in each share as in all before it.
_GROWTH = 64
#: Tables of ids up to this many rows are broadcast.
_BROADCAST_ROWS = 2_000_000


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; all words of a shorter text are one shingle."""
    words = Words(column, BETWEEN_SPACES)
    hashes = words.hashes()
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(hashes) - width + 1)
    shingles = np.zeros(count, np.uint64)
    for i, factor in enumerate(factors):
        shingles += hashes[i : i + count] * factor
    shingles = mix(shingles)
    sets = []
    for a, b in zip(words.bounds, words.bounds[1:]):
        if 0 < b - a < width:
            sets.append(mix(np.sum(hashes[a:b] * factors[: b - a], keepdims=True)))
        else:
            sets.append(np.unique(shingles[a : max(a, b - width + 1)]))
    return sets


def _first_shingles(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, enough to share one with every similar set.

    Similar sets have at least ``percent`` / 100 of the larger one in common, so
    neither misses more than the rest of its own shingles.
    """
    n = len(shingles)
    if n * 100 // percent == n:
        return shingles[:0]  # only equal sets are similar, and those are found without keys
    count = n * (100 - percent) // 100 + 1
    return shingles[np.lexsort((shingles, common[shingles % np.uint64(_CELLS)]))[:count]]


def _fingerprint(shingles: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    mixed = mix(shingles)
    return mixed.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mixed).tobytes()


def _parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A sketch of one bit a cell: whether an odd number of shingles falls there.

    A shingle in only one of two sets flips one bit, so sketches never differ
    in more bits than the sets in shingles.  There are at least as many cells as
    shingles and always a power of two, so a larger sketch folds onto a smaller one.
    """
    bits = max(64, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 64
    cells = (shingles >> np.uint64(8)) & np.uint64(bits - 1)
    return np.packbits(np.bincount(cells.astype(np.int64), minlength=bits) & 1).view(np.int64)


def _batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _describe(docs: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Size and fingerprint of every document's set, and how often each cell's shingles occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(_CELLS, np.int64)
        for part in parts(batches, limit=1 << 20):
            sets = shingle_sets(part["text"], width)
            cells += np.bincount((np.concatenate(sets) % np.uint64(_CELLS)).astype(np.int64), minlength=_CELLS)
            sizes = pa.array(map(len, sets), pa.int64())
            prints, bits = pa.array(map(_fingerprint, sets), pa.binary()), pa.array(map(_parity_bits, sets), pa.list_(pa.int64()))
            yield _batch(doc_id=part["doc_id"], n=sizes, data=prints, bits=bits)
        for number, counts in enumerate(np.split(cells, _SLICES)):  # rows without a document hold the counts
            yield _batch(doc_id=pa.array([None], pa.int64()), n=pa.array([number]), data=pa.array([counts.tobytes()], pa.binary()), bits=pa.nulls(1, pa.list_(pa.int64())))

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(data, np.int64) for data in rows["data"])
        return pd.DataFrame({"n": [rows["n"].iloc[0]], "data": [total.tobytes()]})

    found = written(texts(docs).mapInArrow(run, "doc_id bigint, n bigint, data binary, bits array<bigint>"), "near_duplicates")
    counts = found.filter("doc_id is null").select("n", "data")
    some = counts.groupBy("n", (F.rand(1) * 1000).cast("int")).applyInPandas(add, "n bigint, data binary")
    total = some.groupBy("n").applyInPandas(add, "n bigint, data binary").orderBy("n").collect()
    cells = np.concatenate([np.frombuffer(r.data, np.int64) for r in total]) if total else np.zeros(_CELLS, np.int64)
    return found.filter("doc_id is not null"), cells.astype(np.float32)


def _meetings(docs: DataFrame, sets: DataFrame, common: np.ndarray, width: int, percent: int) -> DataFrame:
    """Documents that share first shingles: key, doc_id, set, leader, near, size.

    A ``key`` stands for all shingles that bring the same ``size`` documents
    together.  ``leader`` is the smallest id among them, and ``near`` tells
    whether the document may be linked with it.  Of equal sets in a partition
    only the first takes part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for part in parts(batches, limit=1 << 20):
            ids, keys = [], []
            for doc_id, shingles in zip(part["doc_id"].to_pylist(), shingle_sets(part["text"], width)):
                known = len(seen)
                seen.add(_fingerprint(shingles))
                if len(seen) > known and len(shingles):
                    keys.append(_first_shingles(shingles, common, percent))
                    ids.append(np.full(len(keys[-1]), doc_id, np.int64))
            if keys:
                yield _batch(key=pa.array(np.concatenate(keys).view(np.int64)), doc_id=pa.array(np.concatenate(ids)))

    same_key, hashed = Window.partitionBy("key"), F.xxhash64("doc_id")
    keyed = texts(docs).mapInArrow(run, "key bigint, doc_id bigint")
    shared = keyed.withColumns({"least": F.min("doc_id").over(same_key), "last": F.max("doc_id").over(same_key)}).filter("least < last")
    halves = [F.sum(half).over(same_key) for half in (hashed.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(hashed, 32))]
    together = shared.select(F.xxhash64(*halves).alias("key"), "doc_id").distinct()
    described = together.join(sets.select("doc_id", F.struct("n", "bits").alias("set")), "doc_id")
    led = described.withColumns({"first": F.min(F.struct("doc_id", "set")).over(same_key), "size": F.count("*").over(same_key)})
    near = _may_link("first.set", "set", percent).alias("near")
    return written(led.select("key", "doc_id", "set", F.col("first.doc_id").alias("leader"), near, "size"), "near_duplicates")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and parity bits of two sets leave room for a link.

    The first words, which tell most sets apart, are compared before all of them.
    """
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    bits_a, bits_b = F.col(f"{a}.bits"), F.col(f"{b}.bits")

    def flipped(i: Column) -> Column:
        """The bits that differ in a word of both sketches, the longer one folded; 0 past the end of the shorter one."""
        folded = F.coalesce(F.get(bits_a, i + F.size(bits_b)), F.get(bits_b, i + F.size(bits_a)), F.lit(0))
        return F.coalesce(F.bit_count(F.get(bits_a, i).bitwiseXOR(F.get(bits_b, i)).bitwiseXOR(folded)), F.lit(0))

    def few(differ: Column) -> Column:
        return differ * (100 + percent) <= (n_a + n_b) * (100 - percent)

    rest = F.aggregate(F.transform(bits_a, lambda _, i: flipped(i)), F.lit(0), lambda total, count: total + count)
    similar_sizes = F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent
    return similar_sizes & few(sum(flipped(F.lit(i)) for i in range(_FIRST_WORDS))) & ((F.size(bits_a) <= _FIRST_WORDS) | few(rest))


def _similar(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole texts are similar enough.

    The few pairs go to the texts, so only texts that have a partner travel.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(parts(batches, "text_a", 1 << 20), "text_b", 1 << 20):
            keep = []
            for x, y in zip(shingle_sets(part["text_a"], width), shingle_sets(part["text_b"], width)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = written(pairs, "near_duplicates")
    if pairs.isEmpty():
        return pairs
    close = broadcast_up_to(pairs, _BROADCAST_ROWS)
    with_a, with_b = (texts(docs).toDF(side, f"text_{side}").join(close, side) for side in "ab")
    with_texts = with_a.join(with_b.hint("merge"), ["a", "b"]).select("a", "b", "text_a", "text_b")
    return written(with_texts.mapInArrow(run, "a bigint, b bigint"), "near_duplicates")


def _copies(sets: DataFrame) -> DataFrame:
    """Links (a, b) from the smallest id of equal sets to the others."""
    equal = sets.filter("n > 0").groupBy("data").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).filter("a < last")
    equal = broadcast_up_to(written(equal.drop("last"), "near_duplicates"), _BROADCAST_ROWS)
    return sets.join(equal, "data").select("a", F.col("doc_id").alias("b")).filter("a != b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id.

    Words are separated by ASCII white space, with A-Z in lower case.  Two
    documents are linked if the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` / 100; a component is named
    after its smallest id.  A text of fewer words is one shingle.  Null texts
    and texts without words have an empty set and are linked with nothing.
    Rows without a ``doc_id`` are left out; other columns than it and ``text`` are ignored.
    """
    docs = docs.filter("doc_id is not null")
    sets, common = _describe(docs, width)
    met = _meetings(docs, sets, common, width, percent)
    first = met.filter("near and doc_id != leader").groupBy("doc_id").agg(F.min("leader").alias("a")).select("a", F.col("doc_id").alias("b"))
    roots = _components(_copies(sets).union(_similar(first, docs, width, percent)))
    mixed = _mixed(_rooted(met.filter("near or size > 2"), roots))  # of two documents, one has met the other
    for drawn in _shares(mixed.agg(F.max("size")).first()[0] or 0):
        found = _similar(_strays(_rooted(mixed, roots), roots, drawn, percent), docs, width, percent)
        if not found.isEmpty():
            roots = _components(roots.select("root", "id").union(found))
    return _rooted(sets, roots).select("doc_id", F.col("n").alias("n_shingles"), F.col("root").alias("component_id"))


def _components(links: DataFrame) -> DataFrame:
    return broadcast_up_to(components(links), _BROADCAST_ROWS)


def _rooted(table: DataFrame, roots: DataFrame) -> DataFrame:
    """``table`` with each document's component as ``root``."""
    return table.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))


def _mixed(rooted: DataFrame) -> DataFrame:
    """The keys whose documents are in different components: key, doc_id, set, main, size.

    ``main`` is the component that has most of a key's documents.
    """
    same_key = Window.partitionBy("key")
    counted = rooted.repartition("key").withColumn("count", F.count("*").over(Window.partitionBy("key", "root")))
    main = counted.withColumns({
        "main": F.max(F.struct("count", "root")).over(same_key)["root"],
        "least": F.min("root").over(same_key),
        "last": F.max("root").over(same_key),
    })
    return written(main.filter("least < last").select("key", "doc_id", "set", "main", "size"), "near_duplicates")


def _shares(size: int) -> list[Column]:
    """Conditions that deal all documents into shares, each ``_GROWTH`` times as large as those before it.

    The first draws a few of ``size`` documents.  One with many links among
    them meets a linked one early and is connected before the large shares, so
    it brings a few links, however many it has.
    """
    steps = 0
    while size > _GROWTH ** (steps + 1):
        steps += 1
    drawn = [F.pmod(F.xxhash64("doc_id"), F.lit(_GROWTH**step)) == 0 for step in range(steps, -1, -1)]
    return drawn[:1] + [now & ~before for before, now in zip(drawn, drawn[1:])]


def _strays(mixed: DataFrame, roots: DataFrame, drawn: Column, percent: int) -> DataFrame:
    """The pairs of a ``drawn`` document and another with a common key in different components that may be similar.

    The members of a key's main component, and what has been connected with it
    since, are never paired with each other.  Texts that differ from a large
    group by a little too much share keys with all of it, so the join itself
    compares sizes and parity bits, and such pairs never become rows.
    """
    main = roots.select(F.col("id").alias("main"), F.col("root").alias("main_root"))
    strays = mixed.join(main, "main", "left").filter(F.col("root") != F.coalesce("main_root", "main")).select(
        F.col("key").alias("stray_key"), F.col("doc_id").alias("stray"), F.col("root").alias("stray_root"), F.col("set").alias("stray_set")
    )
    apart = (F.col("root") != F.col("stray_root")) & _may_link("set", "stray_set", percent)
    pairs = mixed.filter(drawn).join(strays, (F.col("key") == F.col("stray_key")) & apart)
    return pairs.select(F.least("doc_id", "stray").alias("a"), F.greatest("doc_id", "stray").alias("b")).distinct()
