"""Token counts of whole texts under a tokenizer that drops white space."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stacklens.llm.batches import kept, parts
from stacklens.llm.pieces import visible
from stacklens.llm.storage import texts

#: Letters whose lower case is one letter in every library.
_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Never part of a contraction, a letter or a number; a run of them is one match.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Control characters that Python takes for white space and tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class TokenCounter:
    """Counts the tokens of texts, each distinct word encoded once.

    White space never joins a token, so texts are cut there.  Words of plain
    letters, with or without marks around them, go straight to the merge step
    of the tokenizer; all others pass the whole tokenizer, in batches of about
    ``batch_chars`` characters.  The cache is emptied beyond ``max_words``.
    """

    def __init__(self, tokenizer_json: str, batch_chars: int = 100_000, max_words: int = 500_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)").search
        self._batch_chars, self._max_words = batch_chars, max_words
        self._counts: dict[str, int] = {}
        self._plain: dict[str, int] = {}

    def __call__(self, text: str) -> int:
        if _SEPARATORS.search(text):
            return self._encode([text])[0]
        if len(self._counts) > self._max_words:
            self._counts.clear()
            self._plain.clear()
        words = text.split()
        new = set(words).difference(self._counts)
        if new:
            self._learn(new)
        return sum(map(self._counts.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        others = []
        for word in words:
            core = word.strip(_MARKS)
            if not _LETTERS.fullmatch(core) or self._special(word):
                others.append(word)
                continue
            count = self._merged(core.lower())
            if len(core) < len(word):
                before, _, after = word.partition(core)
                count += self._marks(before) + self._marks(after)
            self._counts[word] = count
        self._counts.update(zip(others, self._encode(others), strict=True))

    def _merged(self, word: str) -> int:
        count = self._plain.get(word)
        if count is None:
            count = self._plain[word] = len(self._tokenizer.model.tokenize(visible(word.encode())))
        return count

    def _marks(self, marks: str) -> int:
        if marks and marks not in self._plain:
            self._plain[marks] = self._encode([marks])[0]
        return self._plain[marks] if marks else 0

    def _encode(self, words: list[str]) -> list[int]:
        counts, batch, held = [], [], 0
        for word in words:
            batch.append(word)
            held += len(word)
            if held >= self._batch_chars:
                counts += [len(e) for e in self._tokenizer.encode_batch(batch, add_special_tokens=False)]
                batch, held = [], 0
        return counts + [len(e) for e in self._tokenizer.encode_batch(batch, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    Every whole text counts, a null or empty one as 0.  Only lengths leave the
    tokenizer.  Other columns of ``docs`` are ignored.
    """

    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = kept(f"counts {version}", lambda: TokenCounter(tokenizer_json))
        for part in parts(batches):
            tokens = pa.array(map(count, part["text"].to_pylist()), pa.int64())
            size = pc.cast(pc.binary_length(part["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], size, tokens, pc.greater(tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"]
            )

    return texts(docs).mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
