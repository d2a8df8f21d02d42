"""Groups of spelling variants: words one edit apart, found through permuterm rotations.

A word and its end mark, turned round by ``i`` characters, starts with what
follows the cut and ends with what stands before it.  Without its last
character, the one before the cut, a rotation is a prefix that it shares with

* the words that have another character in that place (a replacement), and
* the word that has none there (a deletion; seen from there, an insertion).

So all neighbours of a word lie in the ranges of its rotations' prefixes.
Spark sorts the rotations by prefix and scans the ranges.  A range holds at
most one word per letter of the alphabet and one without it, however large the
corpus is, and each word takes from it its number of neighbours and the
commonest of them, not a row for each pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacklens.llm.batches import parts
from stacklens.llm.storage import broadcast_up_to, texts, written

#: Letters of Latin-1 text; a maximal run of them is a word.
WORD = r"[A-Za-zÀ-ÿ]+"
#: Marks the end of a word in its rotations; never part of a word.
_END = "$"


def word_counts(docs: DataFrame, min_chars: int = 5, min_count: int = 3, held: int = 300_000) -> DataFrame:
    """The words of all whole texts with A-Z in lower case, and how often they occur: word, n.

    Words of fewer than ``min_chars`` characters or ``min_count`` occurrences
    are left out.  A null text has no words.  A task counts up to ``held``
    distinct words before it passes them on, so common words travel seldom.
    """
    find = re.compile(WORD).findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part in parts(batches):
            for text in pc.ascii_lower(part["text"]).to_pylist():
                counts.update(find(text))
            if len(counts) > held:
                yield _rows(counts, min_chars)
                counts.clear()
        yield _rows(counts, min_chars)

    found = texts(docs).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _rows(counts: Counter[str], min_chars: int) -> pa.RecordBatch:
    kept = [word for word in counts if len(word) >= min_chars]
    return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([counts[w] for w in kept], pa.int64())], ["word", "n"])


def _prefixes(words: DataFrame) -> DataFrame:
    """The rotations of every word: n, the prefix and the edited character after it, empty for the whole rotation."""
    at, size = F.col("at"), F.length("word")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    after = F.concat(F.substring("word", at + 1, size), F.lit(_END))
    whole = F.struct(F.concat(after, F.substring("word", F.lit(1), at)).alias("prefix"), F.lit("").alias("edited"))
    cut = F.struct(F.concat(after, F.substring("word", F.lit(1), at - 1)).alias("prefix"), F.substring("word", at, F.lit(1)).alias("edited"))
    both = F.when(at > 0, F.array(whole, cut)).otherwise(F.array(whole))
    return turned.select("n", F.explode(both).alias("r")).select("r.prefix", "r.edited", "n")


def near_words(words: DataFrame) -> DataFrame:
    """Per word with neighbours: word, n_near, best (the commonest: rank is -n, then word).

    ``words`` holds distinct words and their counts ``n``.
    """
    after, before = F.substring_index("prefix", _END, 1), F.substring_index("prefix", _END, -1)
    member = F.struct(
        (-F.col("n")).alias("rank"),
        F.concat(before, "edited", after).alias("word"),
        (F.col("edited") == "").alias("shorter"),
        # Equal letters in a row give the same word whichever is left out; the first of them stands for all.
        (~before.endswith(F.col("edited"))).alias("counts"),
    )
    ranges = _prefixes(words).groupBy("prefix").agg(F.sort_array(F.collect_list(member)).alias("all")).filter(F.size("all") > 1)

    def neighbours(x):
        return F.filter("all", lambda y: (x["word"] != y["word"]) & (~(x["shorter"] | y["shorter"]) | x["counts"] | y["counts"]))

    found = F.transform("all", lambda x: F.struct(x["word"].alias("word"), neighbours(x).alias("near")))
    each = ranges.select(F.explode(found).alias("x")).filter(F.size("x.near") > 0)
    best = F.get("x.near", F.lit(0))
    return (
        each.select("x.word", F.size("x.near").alias("near"), F.struct(best["rank"].alias("rank"), best["word"].alias("word")).alias("best"))
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The end of the chain that starts at each word of ``forms`` (word, root); every round doubles the steps."""
    while True:
        further = broadcast_up_to(forms.select(F.col("word").alias("root"), F.col("root").alias("next")), 500_000)
        forms = written(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling")
        if forms.filter("next is not null").isEmpty():
            return forms.drop("next")
        forms = forms.drop("next")


def variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Per word: word, form, root, n, n_near, form_n.

    ``n_near`` counts the words that differ by one inserted, deleted or
    replaced character.  ``form`` is the commonest of them (the smallest in
    code-point order among equals) if it occurs at least ``ratio`` times as
    often; ``root`` is where following the forms ends, the word itself if it
    has none.  ``words`` holds distinct words and their counts ``n``.
    """
    words = written(words.select("word", "n"), "spelling")
    usual = -F.col("best.rank") >= ratio * F.col("n")
    found = written(
        words.join(near_words(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling",
    )
    roots = _roots(found.filter("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
