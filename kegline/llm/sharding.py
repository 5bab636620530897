"""Assign documents to shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
Shards take turns claiming their best free slot until none is left, so each
gets an equal part, and a shard added or removed moves few other slots.
Placing a document then takes one look at the slot that its key hashes to.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The table is broadcast, so its size is bounded; 2**20 slots are a few MB.
MAX_SLOTS = 1 << 20


def is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def fill_table(shards: list[str], n_slots: int) -> list[int]:
    """The index of the shard that owns each slot.

    A shard's order of preference starts at a hashed slot and proceeds in
    hashed steps; as the size is prime, it reaches every slot once.
    """
    if not is_prime(n_slots) or not len(shards) <= n_slots <= MAX_SLOTS:
        raise ValueError(f"the number of slots must be a prime from {len(shards)} to {MAX_SLOTS}, not {n_slots}")
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need names of their own, and at least one")
    digests = [hashlib.blake2b(s.encode(), digest_size=16).digest() for s in shards]
    at = [int.from_bytes(d[:8], "big") % n_slots for d in digests]
    step = [int.from_bytes(d[8:], "big") % (n_slots - 1) + 1 for d in digests]
    owner, free = [-1] * n_slots, n_slots
    while True:
        for i in range(len(shards)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % n_slots
            owner[at[i]] = i
            free -= 1
            if not free:
                return owner


def assign_shards(docs: DataFrame, shards: list[str], keys: list[str], n_slots: int = 65537) -> DataFrame:
    """``docs`` with a column ``shard``, replacing one of that name.

    Rows with equal keys share a shard, repeated rows and rows with null
    keys too.  The input is neither shuffled nor sorted.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(list(enumerate(shards[i] for i in fill_table(shards, n_slots))), "_slot int, _shard string")
    slot = F.pmod(F.xxhash64(*(docs[k] for k in keys)), F.lit(n_slots)).cast("int")
    return docs.join(F.broadcast(table), slot == table["_slot"]).select(
        *(docs[c] for c in docs.columns if c != "shard"), table["_shard"].alias("shard"))
