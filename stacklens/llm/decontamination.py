"""Benchmark passages in training documents, found by spaced seeds.

A seed is a hash of some words of a stretch; the mask says which positions
count, so a changed word elsewhere does not matter.  Seeds of the documents are
joined with those of the benchmark.  Around each hit the document is laid
against the benchmark item, and the pair counts as an overlap if some window
agrees in nearly all words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacklens.llm.storage import broadcast_up_to, written

#: Word positions of a seed.  However two of 13 words are changed, this mask
#: still fits somewhere between them.
MASK = (0, 1, 3, 6, 7)


def masks(n_words: int, window: int = 13) -> tuple[tuple[int, ...], ...]:
    """The masks for items of ``n_words``.

    A shorter item than the window may have one changed word, or none if it is
    very short.  One of the masks for its even and its odd positions then fits.
    """
    if n_words >= window:
        return (MASK,)
    return (tuple(range(0, n_words, 2)), tuple(range(1, n_words, 2))) if n_words > 6 else (tuple(range(n_words)),)


def _word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words: runs of letters and digits of any language."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(table: DataFrame, by_length: dict[int, tuple[tuple[int, ...], ...]] | None, all_masks: list[tuple[int, ...]], *keep: str) -> DataFrame:
    """A row for each seed: the columns ``keep``, its position ``at`` and its hash ``seed``.

    With ``by_length``, texts of a listed length use the masks listed for it and all others the common one.
    """
    placed = table.select(*keep, F.col("words").alias("_w"), F.posexplode("words").alias("at", "_"))
    hashes = []
    for mask in all_masks:
        fits = F.col("at") + mask[-1] < F.size("_w")
        if by_length:
            listed = [n for n, own in by_length.items() if mask in own]
            fits &= F.size("_w").isin(listed) | (F.lit(mask == MASK) & ~F.size("_w").isin(list(by_length)))
        hashes.append(F.when(fits, F.xxhash64(F.lit(str(mask)), *[F.get("_w", F.col("at") + i) for i in mask])))
    if len(hashes) == 1:
        return placed.select(*keep, "at", hashes[0].alias("seed")).filter("seed is not null")
    return placed.select(*keep, "at", F.explode(F.array(*hashes)).alias("seed")).filter("seed is not null")


def _sum(flags: Column) -> Column:
    return F.aggregate(flags, F.lit(0), lambda a, b: a + b)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13, agree: int = 11) -> DataFrame:
    """Overlapping pairs: doc_id, item_id, n_words (of the item), n_equal, first_word.

    A pair overlaps if ``agree`` of ``window`` successive words are equal, or
    the same share of a shorter item.  ``n_equal`` counts the equal words over
    the whole item in its best position, ``first_word`` is that position in
    the document (negative if the document starts inside the item).  Null and
    empty texts overlap with nothing.  Only
    doc_id, text and item_id, text are read.
    """
    items = written(
        benchmark.select("item_id", _word_hashes(F.col("text")).alias("words")).filter(F.size("words") > 0), "benchmark"
    )
    short = {r.n: masks(r.n, window) for r in items.select(F.size("words").alias("n")).filter(F.col("n") < window).distinct().collect()}
    used = sorted({MASK, *(mask for own in short.values() for mask in own)})
    seeds = written(_seeds(items, short, used, "item_id").withColumnRenamed("at", "item_at"), "benchmark")
    texts = docs.select("doc_id", _word_hashes(F.col("text")).alias("words"))
    hits = _seeds(texts, None, used, "doc_id", "words").join(broadcast_up_to(seeds, 2_000_000), "seed")
    aligned = hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word"), "words").join(
        broadcast_up_to(items.withColumnRenamed("words", "item"), 100_000), "item_id"
    )
    equal = F.transform("item", lambda word, i: F.coalesce((F.get("words", F.col("first_word") + i) == word).cast("int"), F.lit(0)))
    compared = aligned.select("doc_id", "item_id", "first_word", equal.alias("equal")).distinct()
    span = F.least(F.size("equal"), F.lit(window))
    close = F.exists(
        F.sequence(F.lit(1), F.size("equal") - span + 1), lambda i: _sum(F.slice("equal", i, span)) * window >= span * agree
    )
    place = F.struct(_sum(F.col("equal")).alias("n_equal"), (-F.col("first_word")).alias("back"), F.size("equal").alias("n_words"))
    return (
        compared.filter(close)
        .groupBy("doc_id", "item_id")
        .agg(F.max(place).alias("best"))
        .select("doc_id", "item_id", "best.n_words", "best.n_equal", (-F.col("best.back")).alias("first_word"))
    )
