"""Joins and rankings that stay parallel on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, row_number

from bibliomill.sources.scratch import stage

# Approximate number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1_000

# Maximum number of rows in a batch whose key hashes are broadcast (16 MB of hashes).
MAX_BROADCAST_KEYS = 2_000_000


def _join_key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> str:
    """Return SQL that hashes the join keys. Types must match, or equal values (int vs. bigint) would silently not join."""
    if mismatched := [
        name
        for name in on
        if left.schema[name].simpleString() != right.schema[name].simpleString()
    ]:
        raise TypeError(
            f"the join keys {mismatched} must have the same type on both sides"
        )
    return f"xxhash64({', '.join(on)})"


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table with one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both sides come directly
    from a shuffle. A table just grouped by the join key does not, so the hot key would stay in one task. Adding the
    key's hash to the join forces a separate shuffle of the table, and lets the sort compare numbers before strings.
    No join hint is used: Spark broadcasts the table only when its size is under the session's threshold.
    """
    hash_expr = f"{_join_key_hash(rows, table, on)} AS _hash"
    if not nulls_match:
        joined = rows.selectExpr("*", hash_expr).join(
            table.selectExpr("*", hash_expr), ["_hash", *on], how
        )
        return joined.drop("_hash")
    key_expr = f"struct({', '.join(on)}) AS _key"
    keyed_table = table.selectExpr("*", hash_expr, key_expr).drop(*on)
    return (
        rows.selectExpr("*", hash_expr, key_expr)
        .join(keyed_table, ["_hash", "_key"], how)
        .drop("_hash", "_key")
    )


def slim_skew_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left, inner, semi or anti ``skew_join`` on narrow rows, where a hash column would add significant overhead.

    The hash is computed on demand and is not shuffled. Two consecutive calls on the same key would share a shuffle,
    which prevents a hot key from being split.
    """
    aliases = {name: f"_table_{name}" for name in on}
    key_pairs = [
        (_join_key_hash(rows, table, on), f"xxhash64({', '.join(aliases.values())})"),
        *aliases.items(),
    ]
    joined = rows.join(
        table.withColumnsRenamed(aliases),
        expr(" AND ".join(map(" = ".join, key_pairs))),
        how,
    )
    return joined.drop(*aliases.values())


def prefilter_by_batch(
    table: DataFrame, batch: DataFrame, on: Sequence[str], batch_rows: int
) -> DataFrame:
    """Drop the rows of a large table whose key is definitely absent from a batch of ``batch_rows`` rows.

    This is only an optimisation ahead of an exact join. For a small batch, the table is scanned but not shuffled.
    If the batch is too large to broadcast its key hashes, the table is returned unfiltered.
    """
    return split_by_batch(table, batch, on, batch_rows)[0]


def split_by_batch(
    table: DataFrame, batch: DataFrame, on: Sequence[str], batch_rows: int
) -> list[DataFrame]:
    """Split a table into the rows ``prefilter_by_batch`` keeps and the rest, which can skip an outer join's shuffle."""
    if batch_rows > MAX_BROADCAST_KEYS:
        return [table, table.limit(0)]
    hash_expr = _join_key_hash(table, batch, on)
    batch_hashes = broadcast(batch.selectExpr(f"{hash_expr} AS _wanted"))
    return [
        table.join(batch_hashes, expr(f"{hash_expr} = _wanted"), how)
        for how in ("left_semi", "left_anti")
    ]


def repartition_without_coalescing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` without AQE coalescing, for stages whose work is much larger than their input."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted inner join for keys that may be skewed on both sides.

    A hot key's output is the product of its row counts, which AQE cannot predict from input sizes. Each side of a hot
    key is therefore salted into buckets of about ``tile_rows`` rows, and each pair of buckets (a tile) is joined
    separately. Other keys are not replicated. Both inputs are read twice and should be cheap to compute.
    """
    bucket_counts = (
        left.selectExpr(on, "1 AS is_left")
        .union(right.selectExpr(on, "0"))
        .groupBy(on)
        .agg(
            expr(f"greatest(1, ceil(sum(is_left) / {tile_rows})) AS _left_strips"),
            expr(f"greatest(1, ceil(sum(1 - is_left) / {tile_rows})) AS _right_strips"),
        )
    )
    hot_keys = stage(
        bucket_counts.filter("_left_strips > 1 OR _right_strips > 1"), "frequent-keys"
    )
    if not hot_keys.rows:
        return repartition_without_coalescing(left, on).join(
            repartition_without_coalescing(right, on), on
        )
    salted_keys = [on, "_left_strip", "_right_strip"]

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        replicated = skew_join(rows, hot_keys.df, [on]).selectExpr(
            *rows.columns,
            f"pmod(xxhash64({', '.join(rows.columns)}), coalesce(_{side}_strips, 1)) AS _{side}_strip",
            f"explode(sequence(0L, coalesce(_{other_side}_strips, 1) - 1)) AS _{other_side}_strip",
        )
        return repartition_without_coalescing(replicated, *salted_keys)

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), salted_keys)
        .drop(*salted_keys[1:])
    )


def top_k_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column.

    For k up to 1,000, Spark keeps only each task's top k rows per group before the shuffle, so a large group is never
    shuffled in full to a single task.
    """
    ranked = rows.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(f"rank <= {k:d}")
