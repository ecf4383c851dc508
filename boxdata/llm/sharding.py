"""Placement of documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table; the shards take turns, each claiming the first slot of its order that
is still free. A document's key hashes to a slot, so its shard costs one
lookup, shards get equal shares, and few documents move when a shard is
added or removed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxdata.functions.common import free_name

SLOTS = 65537


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of the shard that claims it. ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shard names must be unique, at least one and at most one a slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} slots: the number must be prime")
    at, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner, free = [-1] * slots, slots
    while True:
        for i in range(len(shards)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            free -= 1
            if not free:
                return owner


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id", otherwise: str = "text",
                  slots: int = SLOTS) -> DataFrame:
    """All rows and columns of ``docs`` with a ``shard`` name (a column of that name is replaced).

    Rows with equal keys share a shard. A row without a key is placed by its
    ``otherwise`` column, so such rows spread as well. The lookup table has
    ``slots`` rows whatever the number of documents, and is broadcast.
    """
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    place = free_name(docs.columns, "_slot")
    table = docs.sparkSession.range(slots).select(
        F.col("id").alias(place), F.get(names, F.get(owners, F.col("id").cast("int")).cast("int")).alias("shard"))
    slot = F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.col(otherwise).cast("string"))), F.lit(slots))
    return docs.drop("shard").withColumn(place, slot).join(F.broadcast(table), place).drop(place)


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write placed documents as Parquet, one folder a shard with about ``files_per_shard`` files."""
    n = placed.select("shard").distinct().count() * files_per_shard
    part = F.pmod(F.hash(*[c for c in placed.columns if c != "shard"]), F.lit(files_per_shard))
    placed.repartition(max(n, 1), "shard", part).write.partitionBy("shard").parquet(path)
