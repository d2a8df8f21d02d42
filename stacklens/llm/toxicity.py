"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is toxic or not.  Hashed features of the word (itself, its beginnings
and its end) score the first case, and one weight couples neighbouring toxic
words.  Labels exist for documents only, so words of toxic documents count as
toxic for training when one of their features is far more common in toxic than
in clean documents.  Forward-backward marginals give the spans, and a document
scores as high as its most toxic word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacklens.llm.batches import parts
from stacklens.llm.storage import texts
from stacklens.llm.words import LETTERS_AND_DIGITS, Words

_BUCKETS = 1 << 18
_BEGINNINGS = (3, 4, 5, 6, 8)  # in bytes
_CHAIN = 64  # words that are worked through one by one; the stretches of a longer text are linked by their end states


def _features(words: Words) -> np.ndarray:
    hashes = [words.hashes(), *(words.hashes(0, n) + np.uint64(n) for n in _BEGINNINGS), words.endings(4) + np.uint64(99)]
    return np.stack([(h % np.uint64(_BUCKETS)).astype(np.int32) for h in hashes])


def _stretches(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word its place in its stretch and the stretch's number; for every stretch how many of its text come before and after."""
    sizes = np.diff(bounds)
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    many = -(-sizes // _CHAIN)
    first = np.cumsum(many) - many
    before = np.arange(many.sum()) - np.repeat(first, many)
    return place % _CHAIN, np.repeat(first, sizes) + place // _CHAIN, before, np.repeat(many, many) - 1 - before


def _entering(odds: np.ndarray, both: float, before: np.ndarray) -> np.ndarray:
    """The odds that each stretch (a column) gets from the one before it in its text.

    A word turns the odds x of the word before into o (1 + both x) / (1 + x).
    Such steps combine like 2 x 2 matrices, so all stretches are combined at
    once and then handed on from one to the next.
    """
    width = odds.shape[1]
    a, b, c, d = np.ones(width), np.zeros(width), np.zeros(width), np.ones(width)
    for o in odds:
        a, b, c, d = o * (both * a + c), o * (both * b + d), a + c, b + d
        scale = 1 / (c + d)
        a, b, c, d = a * scale, b * scale, c * scale, d * scale
    odds_in = np.zeros(width)
    order = np.argsort(before, kind="stable")
    steps = np.searchsorted(before[order], np.arange(1, before.max(initial=0) + 2))
    for i, j in zip(steps, steps[1:]):
        at = order[i:j]
        x = odds_in[at - 1]
        odds_in[at] = (a[at - 1] * x + b[at - 1]) / (c[at - 1] * x + d[at - 1])
    return odds_in


@dataclass
class SpanModel:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, float]:
        """The probability that each word is toxic, and the expected number of toxic neighbours."""
        place, chain, earlier, later = _stretches(bounds)
        scores = self.bias + sum(table[index] for table, index in zip(self.weights, features, strict=True))
        odds = np.zeros((_CHAIN, len(earlier)))  # 0 after the end of a text
        odds[place, chain] = np.exp(np.clip(scores, -30, 30))
        both = np.exp(self.coupling)
        ahead, back = np.empty_like(odds), np.empty_like(odds)
        before = _entering(odds, both, earlier)
        for t in range(_CHAIN):
            before = ahead[t] = odds[t] * (1 + both * before) / (1 + before)
        after = _entering(odds[::-1, ::-1], both, later[::-1])[::-1]
        pairs = 0.0
        for t in reversed(range(_CHAIN)):
            back[t] = (1 + both * after) / (1 + after)
            pairs += (both * ahead[t] * after / (1 + ahead[t] + after * (1 + both * ahead[t]))).sum()
            after = odds[t] * back[t]
        toxic = (ahead * back)[place, chain]
        return toxic / (1 + toxic), pairs


def _marks_toxic(index: np.ndarray, unit: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features seen in toxic text beyond chance, each counted once in a unit."""
    seen, first = np.unique(unit * _BUCKETS + index, return_index=True)
    bad = toxic[first]
    share = bad.mean()
    total = np.bincount(seen % _BUCKETS, minlength=_BUCKETS)
    rate = np.bincount(seen[bad] % _BUCKETS, minlength=_BUCKETS) / np.maximum(total, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = total * (np.nan_to_num(rate * np.log(rate / share)) + np.nan_to_num((1 - rate) * np.log((1 - rate) / (1 - share))))
    return (surprise > 12) & (rate > 0.8)


def _word_labels(features: np.ndarray, document: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic documents with a feature that marks toxic text.

    The feature must stand out by documents and also by the words before it,
    since copies of one document would otherwise count as evidence many times.
    """
    toxic = toxic[document]
    neighbour = np.roll(features[0], 1).astype(np.int64) * 2 + toxic
    found = np.zeros(len(toxic), bool)
    for index in features:
        marks = _marks_toxic(index, document.astype(np.int64), toxic) & _marks_toxic(index, neighbour, toxic)
        found |= marks[index]
    return found & toxic


def fit(docs: DataFrame, labels: DataFrame, toxic_docs: int = 400, clean_docs: int = 1200, steps: int = 30) -> SpanModel:
    """Train on about that many of the documents that ``labels`` (doc_id, toxic 0 or 1) calls toxic and clean.

    Their ids are drawn from the labels, evenly by a hash, before any text is
    read; less than twice as many are drawn.  Without toxic documents the
    model finds nothing.
    """
    labels = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    every = F.when(F.col("toxic") == 1, max(1, sizes.get(1, 0) // toxic_docs)).otherwise(max(1, sizes.get(0, 0) // clean_docs))
    drawn = labels.filter(F.pmod(F.xxhash64("doc_id"), every) == 0)
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(drawn), "doc_id").select("text", "toxic").collect()
    model = SpanModel(np.zeros((len(_BEGINNINGS) + 2, _BUCKETS), np.float32), -6.0, 0.0)
    column = pa.record_batch([pa.array([r.text for r in rows], pa.string())], ["text"])
    found, sizes_of = [np.zeros((len(model.weights), 0), np.int32)], [np.zeros(0, np.int64)]
    for part in parts([column], limit=1 << 18):
        words = Words(part["text"], LETTERS_AND_DIGITS)
        found.append(_features(words))
        sizes_of.append(np.diff(words.bounds))
    features, counts = np.concatenate(found, axis=1), np.concatenate(sizes_of)
    if not features.shape[1] or not sizes.get(1):
        return model
    bounds = np.concatenate([[0], np.cumsum(counts)])
    document = np.repeat(np.arange(len(rows)), counts)
    label = _word_labels(features, document, np.array([r.toxic == 1 for r in rows]))
    neighbours = (label[1:] & label[:-1] & (document[1:] == document[:-1])).sum()
    squares, bias_square, pair_square = np.full_like(model.weights, 1e-3), 1e-3, 1.0
    for _ in range(steps):  # gradient: observed minus expected counts, with a step size for each weight
        expected, pairs = model.marginals(features, bounds)
        miss = label - expected
        for table, square, index in zip(model.weights, squares, features, strict=True):
            pull = np.bincount(index, miss, _BUCKETS) - 0.02 * table
            square += pull**2
            table += 0.5 * pull / np.sqrt(square)
        bias_square += miss.sum() ** 2
        model.bias += 0.3 * miss.sum() / bias_square**0.5
        pair_square += (neighbours - pairs) ** 2
        model.coupling += 0.3 * (neighbours - pairs) / pair_square**0.5
    return model


def score_documents(docs: DataFrame, model: SpanModel, span_at: float = 0.5) -> DataFrame:
    """Per document: doc_id, score, spans (start, end in code points, end exclusive).

    Spans are runs of words that are each toxic with probability ``span_at``
    or more.  A text without words, or null, scores 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, limit=1 << 20):
            words = Words(part["text"], LETTERS_AND_DIGITS)
            toxic, _ = model.marginals(_features(words), words.bounds)
            position = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])  # code points before each byte
            scores, spans = np.zeros(len(part)), []
            for row, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
                scores[row] = toxic[a:b].max(initial=0)
                hit = np.concatenate([[False], toxic[a:b] >= span_at, [False]]).astype(np.int8)
                edges = np.flatnonzero(np.diff(hit))
                begin = position[words.offsets[row]]
                spans.append([
                    {"start": position[words.first[a + i]] - begin, "end": position[words.last[a + j - 1]] - begin}
                    for i, j in zip(edges[::2], edges[1::2])
                ])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    return texts(docs).mapInArrow(run, "doc_id bigint, score double, spans array<struct<start:bigint,end:bigint>>")
