"""Word positions and hashes of a column of texts, computed on its bytes."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(1).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Everything but ASCII white space belongs to a word.
BETWEEN_SPACES = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
#: ASCII letters and digits, and all bytes of other characters.
LETTERS_AND_DIGITS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Words:
    """The words of ``texts`` with A-Z in lower case.

    ``first`` and ``last`` are byte positions (last exclusive) in one buffer
    over all texts, ``bounds[i]:bounds[i + 1]`` are the words of text ``i``
    and ``offsets`` its bytes.
    """

    def __init__(self, texts: pa.Array, member: np.ndarray):
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.data, self.offsets = _LOWER[raw], offsets - offsets[0]
        inside = np.zeros(len(raw) + 1, bool)
        inside[:-1] = member[raw]
        begins, ends = inside.copy(), inside[:-1].copy()
        begins[1:] &= ~inside[:-1]
        begins[self.offsets] = inside[self.offsets]  # a word never runs on into the next text
        ends &= ~inside[1:] | begins[1:]
        self.first, self.last = np.flatnonzero(begins[:-1]), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.first, self.offsets)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODES[self.data] * _powers(int(_WORD_FACTOR), len(self.data) + 1)[:-1], out=sums[1:])
        return sums

    @cached_property
    def _shift(self) -> np.ndarray:
        return _powers(pow(int(_WORD_FACTOR), -1, 2**64), len(self.data) + 1)[self.first]

    def hashes(self, start: int = 0, length: int | None = None) -> np.ndarray:
        """A hash of each word, or of ``length`` of its bytes from ``start`` on."""
        first = np.minimum(self.first + start, self.last)
        last = self.last if length is None else np.minimum(first + length, self.last)
        return mix((self._sums[last] - self._sums[first]) * self._shift)

    def endings(self, length: int) -> np.ndarray:
        """A hash of the last ``length`` bytes of each word."""
        first = np.maximum(self.last - length, self.first)
        back = _powers(pow(int(_WORD_FACTOR), -1, 2**64), len(self.data) + 1)[first]
        return mix((self._sums[self.last] - self._sums[first]) * back)
