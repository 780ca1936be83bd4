"""Stable placement of rows on shards by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime size. Shards take turns
claiming the first slot of their order that is still free, so they end up with equally many slots,
and when a shard comes or goes few other slots change hands. A row's slot is a hash of its key, so
placing it costs one lookup.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537      # prime, so that any step visits all slots


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The index in ``shards`` that owns each slot. ``slots`` must be prime and well above the
    number of shards, whose names must differ."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be named differently and be no more than the slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    place = [xxhash.xxh3_64_intdigest(s, 1) % slots for s in shards]
    step = [xxhash.xxh3_64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    owner, free = np.full(slots, -1, np.int32), slots
    while True:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
            if not free:
                return owner


def place_on_shards(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS,
                    column: str = "shard") -> DataFrame:
    """``rows`` with the name of the shard that ``key`` belongs to in ``column``.

    A column of that name is replaced. Equal keys, also null ones, always share a shard. The table
    has ``slots`` rows whatever the data, so it is broadcast; rows are not shuffled.
    """
    owner = lookup_table(shards, slots)
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(owner.tolist())],
        f"`{column} slot` int, `{column}` string")
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")
    return (rows.drop(column).withColumn(f"{column} slot", slot)
            .join(F.broadcast(table), f"{column} slot").drop(f"{column} slot"))


def write_shards(placed: DataFrame, path: str, column: str = "shard") -> None:
    """Write placed rows as one folder per shard. Every task writes its own file in each folder, so
    a shard of any size is written by many tasks."""
    placed.write.partitionBy(column).parquet(path)
