"""Alignment of two tokenizers over the bytes of a corpus.

The tokens of a text under each tokenizer form a sparse matrix with a row per
token and a column per byte.  The row-wise product of one with the transpose
of the other links the tokens that share bytes.  Where two linked tokens end
together, both tokenizers agree on a boundary; these boundaries cut the text
into groups, and the product of the tokens' group matrices links all tokens of
a group.

Neither tokenizer joins what stands on both sides of a single space or line
break, so texts are cut there and each distinct part is aligned once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacklens.llm import pieces
from stacklens.llm.batches import kept, parts
from stacklens.llm.pieces import byte_characters
from stacklens.llm.storage import texts, written
from stacklens.llm.token_files import text_encoder

#: Which pairs of tokens are listed: those that end together, share bytes or share a group.
LINKS = ("end", "overlap", "group")


@dataclass
class Rows:
    """A sparse 0/1 matrix by rows: row ``i`` has its ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def blocks(ends: np.ndarray) -> Rows:
    """The matrix whose row ``i`` covers the columns from the end of the row before up to ``ends[i]``."""
    return Rows(np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0))


def transposed(rows: Rows, width: int) -> Rows:
    order = np.argsort(rows.columns, kind="stable")
    owner = np.repeat(np.arange(len(rows.starts) - 1), np.diff(rows.starts))
    return Rows(np.searchsorted(rows.columns[order], np.arange(width + 1)), owner[order])


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of ``left @ right`` by row: row, column and value.

    Each one of a left row adds the right row of its column; all rows are
    merged at once, by sorting.
    """
    begin, sizes = right.starts[left.columns], np.diff(right.starts)[left.columns]
    owner = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    column = right.columns[np.repeat(begin, sizes) + within]
    width = int(column.max(initial=0)) + 1
    entry, value = np.unique(owner * width + column, return_counts=True)
    return entry // width, entry % width, value


class Aligner:
    """Aligns texts under a byte-level tokenizer (a) and a SentencePiece model (b).

    Each distinct part of the texts of a call is aligned once; only the first
    tokenizer's ids are kept for later calls, up to a bound.
    """

    def __init__(self, tokenizer_json: str, model: bytes, links: str):
        import sentencepiece
        from tokenizers import Tokenizer

        a = Tokenizer.from_str(tokenizer_json)
        self._a = text_encoder(tokenizer_json)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        names = [a.id_to_token(i) or "" for i in range(a.get_vocab_size())]
        self._a_bytes = [bytes(byte_of[c] for c in name) if set(name) <= set(byte_of) else name.encode() for name in names]
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._b_bytes = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)
        ]
        self._a_sizes, self._b_sizes = (np.array(list(map(len, spelled))) for spelled in (self._a_bytes, self._b_bytes))
        self._links = links

    def __call__(self, texts: pa.Array) -> pa.RecordBatch:
        """Of every text, with a space set before it: n_a, n_b, n_groups, groups, links.

        A text that the tokens of either tokenizer do not spell has none.
        """
        texts = texts.cast(pa.large_string())
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(_large(""), texts, _large(" ")))
        cut, bounds = pieces.cut(spaced, at_marks=False)
        coded = cut.dictionary_encode()
        chosen = coded.indices.to_numpy()
        # matrices have a column for each byte, so they take a share of the parts at a time
        shares = [self._align(coded.dictionary.slice(n, 20_000)) for n in range(0, len(coded.dictionary) or 1, 20_000)]
        aligned, spelled = pa.concat_batches([a for a, _ in shares]), np.concatenate([s for _, s in shares])
        if not spelled.all():  # the parts of a text may still spell it together
            owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
            again = np.unique(owner[~spelled[chosen]])
            whole, _ = self._align(spaced.take(pa.array(again)))
            chosen = np.concatenate([chosen[~np.isin(owner, again)], aligned.num_rows + np.arange(len(again))])
            owner = np.concatenate([owner[~np.isin(owner, again)], again])
            order = np.argsort(owner, kind="stable")
            chosen, bounds = chosen[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))
            aligned = pa.concat_batches([aligned, whole])
        found = aligned.take(pa.array(chosen))
        groups = pa.LargeListArray.from_arrays(pa.array(bounds), found["groups"])
        ends = np.concatenate([[0], np.cumsum(found["links"].value_lengths().to_numpy())])[bounds]
        return pa.RecordBatch.from_arrays(
            [
                *(pa.array(pieces.summed(found[n].to_numpy(), bounds)) for n in ("n_a", "n_b", "n_groups")),
                pc.binary_join(groups, _large(";")).cast(pa.string()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found["links"].flatten()),
            ],
            found.schema.names,
        )

    def _align(self, texts: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
        """The alignment of every text, and whether its tokens spell it; else it has none."""
        packed = self._a(texts)
        n_a = pc.binary_length(packed).to_numpy() // 4
        ids_a = np.frombuffer(b"".join(packed.to_pylist()), "<u4").astype(np.int64)
        # The model sets a space before each text: it takes the place of the first one, or goes again.
        given = texts.to_pylist()
        found = self._b.encode([t[1:] if t[0] == " " else t for t in given], num_threads=1) if given else []
        ids_b, n_b = pieces.flat(ids if t[0] == " " else ids[1:] for t, ids in zip(given, found, strict=True))
        ids_b = ids_b.astype(np.int64)
        spelled = self._spelled(given, ids_a, n_a, self._a_bytes, self._a_sizes) & self._spelled(given, ids_b, n_b, self._b_bytes, self._b_sizes)
        ids_a, ids_b = ids_a[np.repeat(spelled, n_a)], ids_b[np.repeat(spelled, n_b)]
        return self._linked(ids_a, n_a * spelled, ids_b, n_b * spelled), spelled

    def _spelled(self, texts: list[str], ids: np.ndarray, n: np.ndarray, spelling: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """Whether the tokens of each text join to its bytes."""
        data = list(map(str.encode, texts))
        joined = b"".join(map(spelling.__getitem__, ids.tolist()))
        ends = np.concatenate([[0], np.cumsum(sizes[ids])])[np.cumsum(np.concatenate([[0], n]))]
        if joined == b"".join(data) and (np.diff(ends) == np.fromiter(map(len, data), np.int64, len(data))).all():
            return np.ones(len(texts), bool)
        ends = ends.tolist()
        return np.array([joined[i:j] == text for i, j, text in zip(ends, ends[1:], data)], bool)

    def _linked(self, ids_a: np.ndarray, n_a: np.ndarray, ids_b: np.ndarray, n_b: np.ndarray) -> pa.RecordBatch:
        """Align tokens that spell the same bytes, those of all texts side by side in one pair of matrices."""
        end_a, end_b = np.cumsum(self._a_sizes[ids_a]), np.cumsum(self._b_sizes[ids_b])
        bytes_a, bytes_b = blocks(end_a), blocks(end_b)
        row, column, _ = product(bytes_a, transposed(bytes_b, int(end_b.max(initial=0))))
        together = end_a[row] == end_b[column]
        last_a, last_b = row[together], column[together]
        groups_a, groups_b = blocks(last_a + 1), blocks(last_b + 1)  # a row for each group, its tokens as columns
        if self._links == "end":
            row, column = last_a, last_b
        elif self._links == "group":
            row, column, _ = product(transposed(groups_a, len(ids_a)), groups_b)
        named = pc.binary_join_element_wise(_listed(ids_a, groups_a.starts), _listed(ids_b, groups_b.starts), _large("|"))
        tokens = np.cumsum(np.concatenate([[0], n_a]))
        group_at, pair_at = np.searchsorted(last_a, tokens), np.searchsorted(row, tokens)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(n_a), pa.array(n_b), pa.array(np.diff(group_at)),
                pc.binary_join(pa.LargeListArray.from_arrays(pa.array(group_at), named), _large(";")),
                pa.LargeListArray.from_arrays(pa.array(pair_at), pa.array(ids_a[row] << 32 | ids_b[column])),
            ],
            ["n_a", "n_b", "n_groups", "groups", "links"],
        )


def _large(text: str) -> pa.Scalar:
    return pa.scalar(text, pa.large_string())


def _listed(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The ids of each group as text."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), pa.array(ids).cast(pa.large_string())), _large(","))


def align(docs: DataFrame, tokenizer_json: str, model: bytes, links: str = "end") -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, groups, links.

    A space is set before each text.  ``groups`` lists the ids of every group
    as ``a1,a2|b1;a3|b2,b3``; ``links`` holds a number for each linked pair of
    tokens, a's id times 2 ** 32 plus b's.  Which pairs are linked is chosen
    from ``LINKS``; those of a group are as many as its a's times its b's.
    Null and empty texts, and those that the tokens of either tokenizer do not
    spell, have no tokens.  Other columns are ignored.
    """
    if links not in LINKS:
        raise ValueError(f"links must be one of {LINKS}")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    version = hashlib.sha256(tokenizer_json.encode() + model).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept(f"alignment {links} {version}", lambda: Aligner(tokenizer_json, shared.value, links))
        for part in parts(batches):
            aligned = aligner(part["text"])
            yield pa.RecordBatch.from_arrays([part["doc_id"], *aligned.columns], ["doc_id", *aligned.schema.names])

    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>"
    return texts(docs).mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all documents hold each pair: link, n.  Tasks count first, so few rows travel."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link, n = np.unique(batch["links"].flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(link, pa.int64()), pa.array(n, pa.int64())], ["link", "n"])

    return aligned.select("links").mapInArrow(run, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with, for its links, n_links, n_best and count_sum instead of ``links``.

    A link's count is how many links of the corpus hold its pair of ids;
    ``n_best`` counts those links whose count is the highest of their b id,
    ties included, and ``count_sum`` adds the counts up.  Of tokens that end
    together one ends with the other's bytes, so there are at most as many
    different pairs as the vocabularies have bytes, whatever the corpus: the
    counts fit into a broadcast.  Other links have no such bound and raise an
    error beyond 20,000,000 pairs.
    """
    stored = written(aligned, "alignment")
    counts = written(link_counts(stored), "alignment")
    if counts.count() > 20_000_000:
        raise ValueError("too many different pairs; score links that end together")
    table = counts.orderBy("link").toArrow()
    link, n = table["link"].to_numpy(), table["n"].to_numpy()
    b = link & 0xFFFFFFFF
    highest = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b, n)
    shared = aligned.sparkSession.sparkContext.broadcast((link, n, n == highest[b]))
    columns = [name for name in aligned.columns if name != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, is_best = shared.value
        for batch in batches:
            at = np.searchsorted(link, batch["links"].flatten().to_numpy())
            bounds = np.concatenate([[0], np.cumsum(batch["links"].value_lengths().to_numpy())])
            found = batch.select(columns)
            for name, values in (("n_links", np.ones(len(at), np.int64)), ("n_best", is_best[at]), ("count_sum", n[at])):
                sums = np.concatenate([[0], np.cumsum(values)])
                found = found.append_column(name, pa.array(sums[bounds[1:]] - sums[bounds[:-1]], pa.int64()))
            yield found

    schema = ", ".join(f"`{name}` {kind}" for name, kind in aligned.dtypes if name != "links")
    scored = stored.mapInArrow(run, f"{schema}, n_links bigint, n_best bigint, count_sum bigint")
    return written(scored, "alignment")  # in small batches: links take far more room than their sums
