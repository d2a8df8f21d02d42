"""Even, stable placement of documents on shards through a lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, each claiming the first free slot of its order,
until the table is full.  Shares differ by one slot at most, and a shard that
joins or leaves moves little more than its own share.  A key's shard is the
owner of the slot that its hash names.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table; a prime, so that any step visits every slot.
SLOTS = 65_537


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the owning shard for every slot."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shard names must be distinct, at least one and no more than slots")
    at, step = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        at.append(int.from_bytes(digest[:8], "little") % slots)
        step.append(int.from_bytes(digest[8:], "little") % (slots - 1) + 1)
    owner: list[int | None] = [None] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[at[shard]] is not None:
            at[shard] = (at[shard] + step[shard]) % slots
        owner[at[shard]] = shard
    return owner


def with_shard(rows: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``, replacing any of these names.

    Rows with equal keys share a shard; null keys count as one key.  The
    table has ``slots`` rows whatever the input, so it is always broadcast.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(fill_slots(shards, slots))], "slot bigint, shard string"
    )
    keyed = rows.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots))).drop("shard")
    return keyed.join(F.broadcast(table), "slot").select(*[c for c in keyed.columns if c != "slot"], "slot", "shard")


def write_shards(rows: DataFrame, path: str, shards: list[str], key: str = "doc_id") -> None:
    """Write ``rows`` below ``path``, one folder a shard.

    Every task writes its own file into each folder, so no shard has to pass
    through one task.
    """
    with_shard(rows, shards, key).write.partitionBy("shard").parquet(path)
