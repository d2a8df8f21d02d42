"""Token ids of whole texts under a tokenizer that drops white space.

White space never joins a token there, so texts are cut at it and every
distinct word is encoded once.
"""

from __future__ import annotations

import re
import struct

from stacklens.llm.pieces import visible

#: Letters whose lower case is one letter in every library.
_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Never part of a contraction, a letter or a number; a run of them is one match.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Control characters that Python takes for white space and tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids.

    Words of plain letters go straight to the merge step of the tokenizer, all
    others through the whole of it.  The cache is emptied beyond ``max_words``.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 400_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)").search
        self._packed = [struct.pack("<I", i) for i in range(self._tokenizer.get_vocab_size())]
        self._max_words = max_words
        self._words: dict[str, bytes] = {}
        self._plain: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        if _SEPARATORS.search(text):
            return self._encode(text)
        if len(self._words) > self._max_words:
            self._words.clear()
            self._plain.clear()
        words = text.split()
        for word in set(words).difference(self._words):
            self._words[word] = self._learn(word)
        return b"".join(map(self._words.__getitem__, words))

    def _learn(self, word: str) -> bytes:
        core = word.strip(_MARKS)
        if not _LETTERS.fullmatch(core) or self._special(word):
            return self._encode(word)
        if len(core) == len(word):
            return self._merged(word)
        before, _, after = word.partition(core)
        return b"".join([self._merged(part) for part in (before, core, after) if part])

    def _merged(self, match: str) -> bytes:
        """The ids of one match of the tokenizer's split pattern."""
        ids = self._plain.get(match)
        if ids is None:
            lower = match.lower()
            found = self._merge(lower if lower.isascii() else visible(lower.encode()))
            ids = self._plain[match] = b"".join([self._packed[t.id] for t in found])
        return ids

    def _encode(self, text: str) -> bytes:
        return b"".join(map(self._packed.__getitem__, self._tokenizer.encode(text, add_special_tokens=False).ids))
