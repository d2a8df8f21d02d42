"""Byte-level BPE encoding and decoding through a generated SentencePiece model.

A rank file lists byte strings by merge priority.  Written as a SentencePiece
BPE model (bytes as visible characters, scores of minus the rank, text left as
it is) the same vocabulary gives the same merges, and ids equal ranks.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stacklens.llm.batches import kept, parts
from stacklens.llm.pieces import PieceEncoder, all_visible, flat, visible
from stacklens.llm.storage import texts


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, in rank order."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose ids are the ranks of ``tokens``.

    The extra piece at the end is the unknown piece that every model must have.
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _field(1, visible(token).encode()) + _field(2, -float(rank)) + _field(3, normal)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces))
    unchanged = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, unchanged)


def text_encoder(tokens: list[bytes]) -> PieceEncoder:
    """A function from texts to their packed ids."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
    whole = {token: [rank] for rank, token in enumerate(tokens)}

    def encode(matches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # a match that is a token itself keeps that token, whatever its merges
        known = [whole.get(m.encode()) for m in matches]
        others = all_visible([m for m, ids in zip(matches, known, strict=True) if ids is None])
        merged = iter(model.encode(others, num_threads=1) if others else ())
        return flat(ids or next(merged) for ids in known)

    return PieceEncoder(encode)


def encode_documents(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Token ids of every whole text: doc_id, ids (packed unsigned 32-bit, little-endian).

    A null or empty text has no ids.  Special strings are ordinary text.
    Other columns of ``docs`` are ignored, repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    version = hashlib.sha256(b"\0".join(tokens)).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept(f"ranks {version}", lambda: text_encoder(shared.value))
        for part in parts(batches):
            yield pa.RecordBatch.from_arrays([part["doc_id"], encode(part["text"])], ["doc_id", "ids"])

    return texts(docs).mapInArrow(run, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """The bytes that packed ids stand for, as column ``decoded`` after the others."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    schema = f"{', '.join(f'`{n}` {t}' for n, t in encoded.dtypes)}, decoded binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for part in parts(batches, "ids"):
            decoded = [b"".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in part["ids"].to_pylist()]
            yield part.append_column("decoded", pa.array(decoded, pa.binary()))

    return encoded.mapInArrow(run, schema)
