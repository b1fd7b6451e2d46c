"""Even, stable placement of rows on shards through a permutation-filled table.

Every shard has its own preference order over the slots of a prime-sized table.
Shards take turns claiming their next free slot until the table is full, so
their shares differ by at most one slot, and adding or removing a shard moves
few keys besides its own.  The table has a fixed size whatever the input, so it
is broadcast and each row finds its shard with one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime, at least a hundred times the number of shards.
SLOTS = 65_537


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot the position of its shard in ``shards``.

    Names must be distinct; their order does not change which name owns a slot.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("name at least one shard, each once")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the table size must be a prime no smaller than the number of shards")
    walks = []
    for position in sorted(range(len(shards)), key=lambda i: shards[i]):
        digest = hashlib.sha256(shards[position].encode()).digest()
        start = int.from_bytes(digest[:8], "little") % slots
        stride = int.from_bytes(digest[8:16], "little") % (slots - 1) + 1 if slots > 2 else 1
        walks.append([position, start, stride])
    owners = [-1] * slots
    free = slots
    while True:
        for walk in walks:
            position, at, stride = walk
            while owners[at] >= 0:
                at = (at + stride) % slots
            owners[at] = position
            walk[1] = (at + stride) % slots
            free -= 1
            if not free:
                return owners


def place_on_shards(df: DataFrame, key: str, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with the columns ``shard_slot`` (int) and ``shard`` (name).

    Rows with equal keys share a shard; a null key is a key of its own.  Columns
    of ``df`` that already have one of the two names are replaced.  Rows are
    neither dropped nor repeated.
    """
    spark = df.sparkSession
    owners = slot_owners(shards, slots)
    table = spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(owners)], "shard_slot int, shard string"
    )
    slot = F.pmod(F.xxhash64(F.col(f"`{key}`").cast("string")), F.lit(slots)).cast("int")
    # The table's size is fixed by `slots`, so it may always be broadcast.
    return df.drop("shard").withColumn("shard_slot", slot).join(F.broadcast(table), "shard_slot").select(
        *[F.col(f"`{c}`") for c in df.columns if c not in ("shard", "shard_slot")], "shard_slot", "shard"
    )
