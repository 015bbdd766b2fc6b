"""PageRank with a fixed number of iterations.

In each iteration every node receives the same base score: the teleport term plus the mass redistributed from dangling
nodes. A final score is therefore the sum over k of the base score from k iterations before the end, multiplied by the
weight of the length-k walks that reach the node. Walk weights do not depend on the base scores, so several iterations
run in one job, with one shuffle each and no global aggregation in between, and nodes that walks no longer reach are
dropped. The base scores are derived afterwards from the constraint that scores always sum to 1.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bibliomill.sources.scratch import stage

_ITERATIONS_PER_JOB = 5


def _step(
    weights: DataFrame, computed_lengths: Sequence[int], length: int, damping: float
) -> DataFrame:
    """Compute the weights for walks of ``length``, carrying over the weight columns for ``computed_lengths``.

    ``weights`` must include each node's ``targets``. Each node sends a share of its latest weight to its targets and
    its existing weights to itself. Contributions to a target with high in-degree are summed map-side.
    """
    contributions = weights.selectExpr(
        "*",
        f"{damping!r}D * weight_{length - 1} / array_size(targets) AS share",
        "posexplode(array(node) || coalesce(targets, array())) AS (place, receiver)",
    )
    return contributions.groupBy(expr("receiver AS node")).agg(
        *(
            expr(f"sum(if(place = 0, weight_{k}, 0D)) AS weight_{k}")
            for k in computed_lengths
        ),
        expr(f"sum(if(place = 0, 0D, share)) AS weight_{length}"),
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct ``source`` to ``target`` edges.

    A source's outgoing edges come from a single publication and are collected into one adjacency list.
    """
    adjacency = stage(
        edges.groupBy(expr("source AS node")).agg(
            expr("collect_list(target) AS targets")
        ),
        "links",
    ).df
    walks, totals = {(0,): nodes.selectExpr("node", "1D AS weight_0")}, [
        max(nodes.count(), 1)
    ]
    weights = walks[0,]
    for lengths in batched(range(1, iterations + 1), _ITERATIONS_PER_JOB):
        for i, length in enumerate(lengths):
            weights = _step(
                weights.join(adjacency, "node", "left"), lengths[:i], length, damping
            )
        staged = stage(
            weights, "walks", **{f"total_{k}": F.sum(f"weight_{k}") for k in lengths}
        )
        walks[lengths] = staged.df
        totals += [staged.totals[f"total_{k}"] or 0 for k in lengths]
        weights = staged.df.filter(f"weight_{lengths[-1]} > 0")

    base_scores: list[float] = []
    for _ in totals:
        base_scores.insert(
            0,
            (1 - sum(base * total for base, total in zip(base_scores, totals[1:])))
            / totals[0],
        )
    partial_scores = (
        df.selectExpr(
            "node",
            " + ".join(f"{base_scores[k]!r}D * weight_{k}" for k in lengths)
            + " AS score",
        )
        for lengths, df in walks.items()
    )
    return (
        reduce(DataFrame.union, partial_scores)
        .groupBy("node")
        .agg(F.sum("score").alias("score"))
    )
