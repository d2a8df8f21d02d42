"""Byte-level token ids of whole texts, with every distinct piece encoded once.

Byte-level tokenizers first split a text with a fixed pattern and then encode
each match alone.  Some points that no match crosses show in the bytes of a
text, so the texts of a batch are cut there all at once, and each distinct piece
is encoded once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import regex

#: The split pattern of the vocabulary; white space by its Unicode property.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
def byte_characters() -> list[str]:
    """The visible character that stands for each byte in the vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_VISIBLE = str.maketrans({b: c for b, c in enumerate(byte_characters())})


def visible(data: bytes) -> str:
    """``data`` with each byte written as its visible character."""
    return data.decode("latin-1").translate(_VISIBLE)


def all_visible(matches: list[str]) -> list[str]:
    """The bytes of every match in visible characters; byte 255, which UTF-8 never uses, keeps them apart."""
    return visible(b"\xff".join(map(str.encode, matches))).split(visible(b"\xff")) if matches else []


def _table(rule: Callable[[int, int], bool]) -> np.ndarray:
    """Whether ``rule`` holds, for every pair of bytes; the first one counts 256 times."""
    return np.array([rule(a, b) for a in range(256) for b in range(256)])


def _ascii(byte: int, kind: str) -> bool:
    """Whether a byte is a letter or a mark of ASCII."""
    letter = byte < 128 and chr(byte).isalpha()
    return letter if kind == "letter" else 32 < byte < 127 and not letter and not 48 <= byte <= 57


#: Both bytes at the start of a character that is surely no white space.
_NO_SPACE = _table(lambda a, b: 32 < a != 127 and (a, b) not in {
    (0xC2, 0x85), (0xC2, 0xA0), (0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80),
})
#: Both bytes at the end of a character that is surely a letter: ASCII, Latin and Cyrillic ones.
_LETTER = _table(lambda a, b: _ascii(b, "letter") or (
    (0xC3 <= a <= 0xC5 or 0xD0 <= a <= 0xD1) and 0x80 <= b < 0xC0 and bytes([a, b]).decode().isalpha()
))
#: A match always ends between these bytes; an apostrophe may belong to the letters after it.
_MARK_ENDS = _table(lambda a, b: _ascii(a, "mark") and a != 39 and _ascii(b, "letter"))
_MARK = np.array([_ascii(b, "mark") for b in range(256)])


def cut(texts: pa.Array, at_marks: bool = True) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in one array, and where those of each text start.

    Texts are cut before the last space or line break in front of a word and,
    unless ``at_marks`` is off, after a line break and between letters and
    marks.  Matches of the split pattern always end there, whatever follows.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    data = texts.buffers()[2].slice(first, size) if size else pa.py_buffer(b"")
    offsets = offsets - first
    raw = np.zeros(size + 3, np.uint8)  # two bytes before the texts, one after
    raw[2:-1] = np.frombuffer(data, np.uint8)
    pairs = raw[:-1].astype(np.uint16) << 8 | raw[1:]
    own = raw[2:]
    word = _NO_SPACE[pairs[2:]]
    word = np.append(word, False)
    word[offsets] = False  # what stands before it belongs to another text
    begins = (own == 32) | (own == 10)
    begins[:-1] &= word[1:]
    if at_marks:
        begins[1:] |= (own[:-1] == 10) & word[1:]
        begins |= _MARK[own] & np.append(_LETTER[pairs[:-2]], False)[: len(own)]
        begins[1:] |= _MARK_ENDS[pairs[2:]]
    else:
        begins[1:] &= own[:-1] != 32
    begins[offsets] = True
    starts = np.flatnonzero(begins)
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), data])
    return pieces, np.searchsorted(starts, offsets)


def gathered(values: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these numbers, one after another; ``sizes`` are those of all runs."""
    starts, n = (np.cumsum(sizes) - sizes)[chosen], sizes[chosen]
    return values[np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())]


def summed(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between every two neighbours in ``bounds``."""
    sums = np.concatenate([[0], np.cumsum(values)])[bounds]
    return sums[1:] - sums[:-1]


def flat(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the lists, and how many each list has."""
    numbers, sizes = [], []
    for own in lists:  # no list is kept, so the garbage collector has nothing to search
        numbers += own
        sizes.append(len(own))
    return np.array(numbers, "<u4"), np.array(sizes, np.int64)


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``encode`` gets a list of matches of the split pattern and returns all
    their ids and how many each match has.  Pieces that occur more than once in
    a call are kept for later ones until there are ``max_pieces``, so memory
    stays bounded for any vocabulary.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_pieces: int = 150_000):
        self._encode, self._max_pieces = encode, max_pieces
        self._find = regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids, self._sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """The packed ids of every text."""
        pieces, bounds = cut(texts)
        coded = pieces.dictionary_encode()
        chosen, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        numbers = np.fromiter((self._numbers.get(piece, -1) for piece in distinct), np.int64, len(distinct))
        new = np.flatnonzero(numbers < 0)
        numbers[new] = len(self._sizes) + np.arange(len(new))
        new_pieces = [distinct[n] for n in new.tolist()]
        new_ids, new_sizes = self._learn(new_pieces)
        ids, sizes = np.concatenate([self._ids, new_ids]), np.concatenate([self._sizes, new_sizes])
        chosen = numbers[chosen]
        found = gathered(ids, sizes, chosen)
        ends = np.concatenate([[0], np.cumsum(summed(sizes[chosen], bounds))]) * 4

        if len(self._sizes) > self._max_pieces:
            self._forget()
        else:
            often = np.flatnonzero(np.bincount(chosen, minlength=len(sizes))[len(self._sizes) :] > 1)
            self._numbers.update(zip([new_pieces[n] for n in often.tolist()], range(len(self._sizes), len(self._sizes) + len(often))))
            self._ids = np.concatenate([self._ids, gathered(new_ids, new_sizes, often)])
            self._sizes = np.concatenate([self._sizes, new_sizes[often]])
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(found)]).cast(pa.binary())

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces; most are one match of the split pattern, a word or a mark."""
        matches, counts = [], []
        for piece in pieces:
            if len(piece) == 1 or piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
                matches.append(piece)
                counts.append(1)
            else:
                found = self._find(piece)
                matches += found
                counts.append(len(found))
        ids, sizes = self._encode(matches)
        return ids, summed(sizes, np.cumsum([0, *counts]))
