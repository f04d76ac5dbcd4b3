"""Place records on shards by a lookup table that barely changes when shards come or go.

Every shard orders the slots of a prime-sized table by a permutation of its own.
The shards take turns: each claims its most preferred free slot until the table
is full, so all shards hold the same number of slots, give or take one. A record
goes to the shard of the slot that its key hashes to, one array access per row.
The table's size is a parameter and does not grow with the data.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def lookup_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For each slot the number of its shard in ``shards``, whose names must differ."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need names, each of them once")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError("the number of slots must be prime and no less than the number of shards")
    names = [name.encode() for name in shards]
    places = [zlib.crc32(b"offset:" + name) % slots for name in names]
    steps = [zlib.crc32(b"skip:" + name) % (slots - 1) + 1 for name in names]
    table = [-1] * slots
    for claimed in range(slots):
        shard = claimed % len(shards)
        while table[places[shard]] >= 0:
            places[shard] = (places[shard] + steps[shard]) % slots
        table[places[shard]] = shard
    return table


def place_records(records: DataFrame, key: str, shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """``records`` with the columns ``slot`` and ``shard`` (the shard's name), replaced where they exist.

    Equal keys share a shard. A null key is a key like any other, and
    an empty table stays empty. The table
    travels to the executors once, as a broadcast of one row.
    """
    spark = records.sparkSession
    table = spark.createDataFrame([(lookup_table(shards, slots), list(shards))], "`shards of slots` array<int>, `names of shards` array<string>")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    placed = records.withColumn("slot", slot).join(F.broadcast(table))
    placed = placed.withColumn("shard", F.expr("`names of shards`[`shards of slots`[slot]]"))
    return placed.select(*[c for c in records.columns if c not in ("slot", "shard")], "slot", "shard")
