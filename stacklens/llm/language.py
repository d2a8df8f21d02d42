"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit, a linear classifier over
hashed byte n-grams tells on which side a text lies.  The answer is the
language whose codeword fits the margins best, each bit weighted by how well
its classifier separates the training texts; a close second marks the text as
ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacklens.llm.batches import parts
from stacklens.llm.storage import texts

_BUCKETS = 2048
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)


def features(column: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed 1- to 3-byte sequences, a row a text."""
    out = np.zeros((len(column), _BUCKETS), np.float32)
    for row, text in enumerate(column.to_pylist()):
        a = _LOWER[np.frombuffer(text.encode(), np.uint8)]
        pair = a[:-1] * np.uint32(257) + a[1:]
        triple = pair[:-1] * np.uint32(263) + a[2:]
        grams = [(g * np.uint32(2654435761)) >> np.uint32(21) for g in (a, pair + np.uint32(1 << 20), triple + np.uint32(1 << 28))]
        counts = sum(np.bincount(g, minlength=_BUCKETS) for g in grams)
        out[row] = np.sqrt(counts / max(1, counts.sum()))
    return out


def codewords(languages: int, draws: int = 200) -> np.ndarray:
    """A +1/-1 codeword per language: the random code whose closest two lie furthest apart."""
    bits = max(15, math.ceil(10 * math.log2(max(2, languages))))
    rng, best, apart = np.random.default_rng(7), None, -1
    for _ in range(draws):
        code = rng.choice([-1.0, 1.0], (languages, bits))
        distance = (bits - code @ code.T) / 2 + np.eye(languages) * bits
        if distance.min() > apart:
            best, apart = code, distance.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of every language, a row a text."""
        margins = x @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        odds = np.exp(loss.min(1, keepdims=True) - loss)
        return odds / odds.sum(1, keepdims=True)


def fit(labelled: DataFrame, per_language: int = 400, steps: int = 150) -> LanguageModel:
    """Train on the columns ``text`` and ``lang`` of about ``per_language`` rows of each language.

    The rows are drawn evenly by a hash of ``doc_id``.  A short middle part of
    each text is a second example, so that short texts are learned too.
    """
    labelled = labelled.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((_BUCKETS, 1), np.float32), np.zeros(1), np.ones(1))
    every = F.create_map(*[F.lit(x) for lang in languages for x in (lang, max(1, sizes[lang] // per_language))])
    rows = labelled.filter(F.pmod(F.xxhash64("doc_id"), every[F.col("lang")]) == 0).select("text", "lang").collect()
    middles = [r.text[len(r.text) // 2 :][:60] for r in rows]
    x = features(pa.array([*(r.text for r in rows), *middles]))
    code = codewords(len(languages))
    y = code[[languages.index(r.lang) for r in rows] * 2].astype(np.float32)
    weights, bias = np.zeros((_BUCKETS, y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    moved, moved_bias = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):  # logistic loss for all bits at once, gradient steps with momentum
        pull = y / (1 + np.exp(np.clip(y * (x @ weights + bias), -30, 30))) / len(y)
        moved = 0.9 * moved + 40 * (x.T @ pull - 1e-5 * weights)
        moved_bias = 0.9 * moved_bias + pull.sum(0)
        weights, bias = weights + moved, bias + moved_bias
    right = ((x @ weights + bias) * y > 0).mean(0)
    return LanguageModel(languages, code, weights, bias, right / right.mean())


def identify(docs: DataFrame, model: LanguageModel, close: float = 0.2) -> DataFrame:
    """Per document: doc_id, lang_pred, score, ambiguous.

    ``score`` is the probability of the predicted language; a text is
    ambiguous when the second language comes within ``close`` of it.  A null
    text and one without a letter get ``und`` and score 0, as does every text
    if the model has seen no language.  Only the text is looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, limit=2 << 20):
            letters = pc.match_substring_regex(part["text"], r"\p{L}").to_numpy(zero_copy_only=False)
            if model.languages:
                scores = np.sort(found := model.scores(features(part["text"])), axis=1)
                names = np.array(model.languages, object)[found.argmax(1)]
                top, second = scores[:, -1], scores[:, -2] if scores.shape[1] > 1 else np.zeros(len(scores))
            else:
                names, top, second = np.full(len(letters), "und", object), np.zeros(len(letters)), np.zeros(len(letters))
            columns = [
                pa.array(np.where(letters, names, "und"), pa.string()),
                pa.array(np.where(letters, top, 0.0), pa.float64()),
                pa.array(letters & (top - second < close)),
            ]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", "lang_pred", "score", "ambiguous"])

    return texts(docs).mapInArrow(run, "doc_id bigint, lang_pred string, score double, ambiguous boolean")
