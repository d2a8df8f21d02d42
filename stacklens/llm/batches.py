"""Arrow batches cut into parts of bounded size for functions inside tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType

import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a function holds at a time; one longer text comes alone.
PART_BYTES = 4 << 20


def _give_back() -> None:
    """Return freed memory to the system; idle Python workers would hold it while other steps run."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # absent outside glibc
    if trim:
        trim(0)


def parts(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in parts of at most ``limit`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held + size > limit and row > start:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
        _give_back()


def kept(key: str, make: Callable[[], object]) -> object:
    """``make()``, or what it returned for the same key earlier in this process.

    Spark runs many tasks in one Python worker; a slow object with caches is
    built once there.  A worker keeps one object, so memory stays bounded.
    """
    held = sys.modules.setdefault("stacklens_worker", ModuleType("stacklens_worker")).__dict__
    if held.get("key") != key:
        held.update(key=key, value=make())
    return held["value"]
