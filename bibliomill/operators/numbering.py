"""Assign consecutive row numbers without shuffling to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, monotonically_increasing_id

from bibliomill.sources.scratch import stage

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order_by``, which should be a unique key.

    The rows are globally sorted and staged once so that their positions are stable. Only per-partition row counts
    are collected to the driver, to convert those positions into consecutive numbers.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    partition_id = expr(f"int(shiftright(_place, {_ROW_OFFSET_BITS}))")
    staged = stage(sorted_df, "sorted", last_partition=F.max(partition_id))
    partition_sizes = {0: staged.rows}
    if staged.totals["last_partition"]:
        partition_sizes = dict(staged.df.groupBy(partition_id).count().collect())
    offsets, partition_start = [], start
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{partition_start - (index << _ROW_OFFSET_BITS)}L")
        partition_start += partition_sizes.get(index, 0)
    offset = get(expr(f"array({', '.join(offsets)})"), partition_id)
    return staged.df.withColumn(name, col("_place") + offset).drop("_place")


def add_entry_ids(
    entries: DataFrame,
    parents: DataFrame,
    parent_id: str,
    max_entries: int,
    name: str,
    start: int = 1,
) -> DataFrame:
    """Add a unique ID ordered by parent (page or file) ID, then by the entry's ``position`` within the parent.

    Each parent reserves a range of ``max_entries`` IDs, so only the parent IDs need sorting. IDs are not consecutive.
    """
    numbered_parents = add_row_numbers(
        parents.select(parent_id), [parent_id], "_parent"
    )
    entry_id = expr(f"{start:d}L + _parent * {max_entries:d} + position - 1")
    return (
        entries.join(numbered_parents, parent_id)
        .withColumn(name, entry_id)
        .drop("_parent")
    )
