"""Find pairs of members, such as authors or terms, that co-occur in multiple lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from bibliomill.operators.skew import slim_skew_join, tiled_join
from bibliomill.sources.scratch import stage

# Lists up to this size are exploded into pairs without a shuffle, giving fewer than 500 pairs each.
MAX_SHORT_LIST_SIZE = 32

_PAIR_AGGREGATES = {
    "together": "sum",
    "strength": "sum",
    "first_year": "min",
    "last_year": "max",
}


def explode_pairs(lists: DataFrame) -> DataFrame:
    """Explode ``members``, a short sorted array, into one row per pair, with ``a`` preceding ``b``."""
    other_columns = [name for name in lists.columns if name != "members"]
    return lists.selectExpr("*", "posexplode(members) AS (index, a)").selectExpr(
        *other_columns, "a", "explode(slice(members, index + 2, size(members))) AS b"
    )


def _aggregate_pair_stats(
    df: DataFrame, *keys: str, also: tuple[str, ...] = ()
) -> DataFrame:
    agg_exprs = [
        f"{function}({name}) AS {name}" for name, function in _PAIR_AGGREGATES.items()
    ]
    return df.groupBy(*keys).agg(*map(expr, [*agg_exprs, *also]))


def find_repeated_pairs(
    lists: DataFrame, max_short_size: int = MAX_SHORT_LIST_SIZE
) -> DataFrame:
    """Find pairs ``a`` < ``b`` that co-occur in at least two rows of ``lists`` (ingest_seq, year, distinct ``members``).

    ``together`` counts those rows, ``strength`` sums 1 / (members - 1) over them, and ``first_year`` and
    ``last_year`` give their year range. The result is exact for lists of any length.

    A list of a thousand authors would produce half a million pairs, nearly all of which occur only once. However, a
    pair that shares two lists must share one that is neither member's longest. Each member is therefore excluded from
    its longest list during pair generation, and that list's contribution is added back to the pairs found elsewhere.
    Only the shorter of a pair's two longest lists can contain both members, so this takes a single lookup.
    """
    weighted_lists = lists.filter("size(members) > 1").selectExpr(
        "ingest_seq",
        "sort_array(members) AS members",
        "1L AS together",
        "1D / (size(members) - 1) AS strength",
        "year AS first_year",
        "year AS last_year",
    )
    short_pairs = explode_pairs(
        weighted_lists.filter(f"size(members) <= {max_short_size:d}").drop("ingest_seq")
    )

    long_lists = _aggregate_pair_stats(
        weighted_lists.filter(f"size(members) > {max_short_size:d}"),
        "members",
        also=("min(ingest_seq) AS id",),
    )
    memberships = long_lists.selectExpr(
        "struct(size(members) AS length, id) AS list",
        "explode(members) AS member",
        *_PAIR_AGGREGATES,
    )
    memberships = stage(memberships, "long-lists")
    if not memberships.rows:
        return _aggregate_pair_stats(short_pairs, "a", "b").filter("together > 1")

    # Every pair in a duplicated list is a repeated pair, so no member is excluded from such a list.
    longest = (
        memberships.df.filter("together = 1")
        .groupBy("member")
        .agg(F.max("list").alias("longest"))
    )
    pruned = stage(
        memberships.df.join(
            longest.toDF("member", "list"), ["member", "list"], "left_anti"
        ),
        "paired",
    ).df
    long_pairs = tiled_join(
        pruned.withColumnRenamed("member", "a"),
        pruned.selectExpr("list", "member AS b"),
        "list",
    )
    candidates = _aggregate_pair_stats(
        short_pairs.unionByName(long_pairs.filter("a < b").drop("list")), "a", "b"
    )

    for side in ("a", "b"):
        candidates = slim_skew_join(
            candidates, longest.toDF(side, f"longest_{side}"), [side]
        )
    keyed_candidates = candidates.selectExpr(
        "*",
        "least(longest_a, longest_b) AS list",
        "if(longest_a <=> least(longest_a, longest_b), b, a) AS member",
    )
    contributions = memberships.df.selectExpr(
        "list", "member", f"struct({', '.join(_PAIR_AGGREGATES)}) AS credit"
    )
    pair_totals = slim_skew_join(
        keyed_candidates, contributions, ["list", "member"]
    ).selectExpr(
        "a",
        "b",
        "together + coalesce(credit.together, 0) AS together",
        "strength + coalesce(credit.strength, 0D) AS strength",
        "least(first_year, credit.first_year) AS first_year",
        "greatest(last_year, credit.last_year) AS last_year",
    )
    return pair_totals.filter("together > 1")


def find_repeated_partners(
    lists: DataFrame, max_short_size: int = MAX_SHORT_LIST_SIZE
) -> DataFrame:
    """For each ``member`` of a long list, find the ``partners`` in that list that it also co-occurs with elsewhere.

    Long lists have more than ``max_short_size`` members. Each repeated pair is looked up in the long lists of whichever
    member has fewer. This avoids self-joining a long list and limits fan-out from members that appear in many lists.
    """
    long_lists = lists.filter(f"size(members) > {max_short_size:d}")
    memberships = stage(
        long_lists.selectExpr("ingest_seq", "explode(members) AS member"), "seats"
    ).df
    pairs = find_repeated_pairs(lists, max_short_size)
    for side in ("a", "b"):
        pairs = slim_skew_join(
            pairs,
            memberships.groupBy("member").count().toDF(side, f"seats_{side}"),
            [side],
            "inner",
        )
    rarer_first = pairs.selectExpr(
        "if(seats_a <= seats_b, a, b) AS member",
        "if(seats_a <= seats_b, b, a) AS partner",
    )
    candidates = tiled_join(memberships, stage(rarer_first, "pairs").df, "member")
    matched = candidates.join(
        memberships.toDF("ingest_seq", "partner"),
        ["ingest_seq", "partner"],
        "left_semi",
    )
    symmetric = matched.selectExpr(
        "ingest_seq", "stack(2, member, partner, partner, member) AS (member, partner)"
    )
    return symmetric.groupBy("ingest_seq", "member").agg(
        collect_list("partner").alias("partners")
    )
