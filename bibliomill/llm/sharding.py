"""Sharding with Maglev consistent hashing (Eisenbud et al., "Maglev", NSDI 2016).

Each shard's id determines a preference order over the slots of a prime-sized lookup table. Shards are assigned their
most preferred free slot in round-robin order, so their slot counts differ by at most one, and adding or removing a
shard reassigns few of the other slots. A row goes to the shard that owns the slot its key hashes to.

The table is built once, from the shard ids alone. Rows are assigned with built-in Spark expressions and no shuffle.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

# This prime caps the broadcast lookup table at tens of megabytes. It supports 10,000 shards at 100 slots per shard,
# which balances them to within 1%.
MAX_SLOTS = 1_048_573
DEFAULT_SLOTS = 65_537


def _iter_slot_preferences(shard: str, slots: int) -> Iterator[int]:
    """Iterate over the slots in the shard's preference order. The slot count is prime, so any step visits them all."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return (position % slots for position in count(offset, step))


def build_maglev_table(shards: Sequence[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Build the slot-to-shard lookup table. The result does not depend on the order of ``shards``."""
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError(
            "the shards must be distinct, at least one, and no more than the slots"
        )
    table = [None] * slots
    round_robin = cycle(
        [(shard, _iter_slot_preferences(str(shard), slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, slots):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def assign_shards(
    docs: DataFrame,
    shards: int | Sequence[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    ``shards`` is a shard count or a sequence of shard ids. Only the key is hashed, cast to a string so that its type
    does not matter. Rows with equal keys, including nulls, share a shard. Keep ``slots`` fixed when the shards change.
    """
    table = build_maglev_table(
        range(shards) if isinstance(shards, int) else shards, slots
    )
    shard_by_slot = split(lit(",".join(map(str, table))), ",").cast("array<int>")
    lookup_table = docs.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_by_slot).alias("slot", "shard")
    )
    docs_with_slot = docs.withColumn(
        "slot", pmod(xxhash64(col(key).cast("string")), lit(slots)).cast("int")
    )
    return docs_with_slot.drop("shard").join(broadcast(lookup_table), "slot")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the rows to a new Parquet table partitioned by ``shard``.

    The rebalance hint produces one file for a small shard and splits a large shard across as many tasks as it needs.
    """
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
