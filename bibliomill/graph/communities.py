"""Community detection on a weighted graph by iterative modularity optimization.

The algorithm alternates between two phases. A merge step joins each community to the neighbour with the best gain; a
local-move step reassigns individual nodes to better communities, correcting poor greedy merges. Both update the whole
graph at once, and steps that do not increase modularity are discarded. Integer weights and hash-based choices make the
result deterministic. Labels propagate only along edges, so they never cross connected components.

Because edges are shuffled repeatedly, they store only numeric node IDs, assigned up front in name order. Hashes are
computed from the names, so no choice depends on the ID assignment.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from bibliomill.operators.numbering import add_row_numbers
from bibliomill.operators.skew import slim_skew_join
from bibliomill.session import run_concurrently
from bibliomill.sources.scratch import Staged, stage

_WEIGHT_UNIT = 2**20


@dataclass(frozen=True)
class _CommunityState:
    """Staged tables for one step: node assignments (``members``), the community graph (``between``), and each
    community's volume and merge target (``communities``). A local-move step also saves its node-to-community weights
    (``ties``) for the next one to reuse.
    """

    members: Staged
    between: Staged
    communities: Staged
    ties: Staged | None = None

    @property
    def modularity(self) -> float:
        totals = self.communities.totals
        return (
            totals["inside"] / totals["volume"]
            - int(totals["squares"]) / totals["volume"] ** 2
        )

    def discard(self) -> None:
        for table in filter(
            None, (self.members, self.between, self.communities, self.ties)
        ):
            table.discard()


def _rate(between: DataFrame, names: DataFrame, total: int, step: int) -> Staged:
    """Compute each community's name, volume, internal weight and merge target (``pick``) from the community graph."""
    weight_sums = between.groupBy("community").agg(F.sum("weight").alias("volume"))
    volumes = stage(
        weight_sums.join(names.toDF("community", "name"), "community"), "volumes"
    )
    candidates = slim_skew_join(
        between, volumes.df.toDF("other", "other_volume", "other_name"), ["other"]
    )
    candidates = slim_skew_join(candidates, volumes.df, ["community"])
    gain = f"weight - double(volume) * other_volume / {total}"
    # Apply a small size penalty to the gain so that a hub is not selected by all its neighbours at once.
    adjusted_gain = f"({gain}) / sqrt(sqrt(double(volume) * other_volume))"
    # Tie-breaking is symmetric across an edge, so the only possible cycles of merge targets are mutual pairs.
    sort_key = f"struct({adjusted_gain}, xxhash64({step}, least(name, other_name), greatest(name, other_name)), other)"
    stats = candidates.groupBy("community", "name", "volume").agg(
        expr("sum(if(community = other, weight, 0)) AS inside"),
        expr(
            f"max(if(community != other AND {gain} > 0, {sort_key}, NULL)).other AS pick"
        ),
    )
    sum_of_squares = expr("sum(cast(volume AS decimal(19)) * volume)")
    staged_stats = stage(
        stats,
        "communities",
        inside=F.sum("inside"),
        volume=F.sum("volume"),
        squares=sum_of_squares,
    )
    volumes.discard()
    return staged_stats


def _contract_edges(edges: DataFrame, labels: DataFrame, *endpoints: str) -> DataFrame:
    """Relabel the given endpoint columns where a new label exists, then sum the weights of parallel edges."""
    relabelled = edges
    for endpoint in endpoints:
        relabelled = slim_skew_join(
            relabelled, labels.toDF(endpoint, "label"), [endpoint]
        )
        relabelled = relabelled.withColumn(endpoint, coalesce("label", endpoint)).drop(
            "label"
        )
    return relabelled.groupBy(edges.drop("weight").columns).agg(
        F.sum("weight").alias("weight")
    )


def _merge_communities(
    names: DataFrame, total: int, split: _CommunityState, step: int
) -> _CommunityState:
    """Merge each pair of communities that target each other, along with any that target either of them.

    Other merges are decided by a hash-based coin flip. Reads only the community graph, never the node-level edges.
    """
    targets = split.communities.df.selectExpr(
        "community", "pick", f"xxhash64({step}, name) < 0 AS heads"
    )
    chains = slim_skew_join(
        targets.filter("pick IS NOT NULL"),
        targets.toDF("pick", "second", "pick_heads"),
        ["pick"],
    )
    chains = slim_skew_join(
        chains, targets.drop("heads").toDF("second", "third"), ["second"]
    )
    merges = chains.selectExpr(
        "community",
        "CASE WHEN third = pick THEN least(pick, second) WHEN heads AND NOT pick_heads THEN pick END AS joined",
    )
    merges = slim_skew_join(merges, merges.toDF("joined", "onward"), ["joined"])
    labels = stage(
        merges.filter("joined IS NOT NULL").selectExpr(
            "community", "coalesce(onward, joined) label"
        ),
        "joins",
    )
    members = slim_skew_join(split.members.df, labels.df, ["community"]).selectExpr(
        "node", "coalesce(label, community) AS community"
    )
    between = _contract_edges(split.between.df, labels.df, "community", "other")
    staging_jobs = {
        "members": partial(stage, members, "members"),
        "between": partial(stage, between, "between"),
    }
    staged = run_concurrently(members.sparkSession, staging_jobs)
    labels.discard()
    return _CommunityState(
        **staged, communities=_rate(staged["between"].df, names, total, step)
    )


def _move_nodes(
    edges: DataFrame, nodes: DataFrame, total: int, split: _CommunityState, step: int
) -> _CommunityState:
    """Move about two thirds of the nodes to their best community, fixing the rest so neighbours do not just swap.

    The node-to-community weights (``ties``) provide both the new community graph and the next step's candidates, so a
    local-move step that follows another scans the edges only once.
    """
    ties = (
        split.ties.df
        if split.ties
        else _contract_edges(edges, split.members.df, "other")
    )
    candidates = ties.toDF("node", "option", "weight").union(
        split.members.df.selectExpr("node", "community", "0L")
    )
    volumes = split.communities.df.selectExpr(
        "community AS option", "volume", "name AS option_name"
    )
    flagged_nodes = nodes.join(split.members.df, "node").selectExpr(
        "node", "degree", "community", f"pmod(xxhash64({step}, name), 3) > 0 AS moves"
    )
    gain = f"weight - double(degree) * (volume - if(option = community, degree, 0)) / {total}"
    # The current community may appear twice, with its actual weight and with zero. The max selects the former.
    sort_key = (
        f"struct({gain}, option = community, xxhash64({step}, option_name), option)"
    )
    assignments = (
        slim_skew_join(
            slim_skew_join(candidates, volumes, ["option"]), flagged_nodes, ["node"]
        )
        .filter("option = community OR moves")
        .groupBy("node")
        .agg(expr(f"max({sort_key}).option AS community"))
    )
    members = stage(assignments, "members")
    new_ties = stage(_contract_edges(edges, members.df, "other"), "ties")
    between = stage(
        _contract_edges(
            new_ties.df.withColumnRenamed("node", "community"), members.df, "community"
        ),
        "between",
    )
    return _CommunityState(
        members,
        between,
        _rate(between.df, nodes.select("node", "name"), total, step),
        new_ties,
    )


def communities(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Return the ``community`` and ``community_size`` of each ``node``.

    ``edges`` holds distinct edges ``a``-``b`` with a ``weight``. Each community is identified by its smallest node.
    Iteration stops when neither merging nor local moves improve modularity by at least ``min_gain``.
    """
    integer_weight = f"greatest(1L, bigint(rint(weight * {_WEIGHT_UNIT}))) AS weight"
    named_edges = stage(
        edges.selectExpr("a", "b", integer_weight),
        "named-edges",
        weight=F.sum("weight"),
    )
    endpoints = named_edges.df.selectExpr("explode(array(a, b)) AS name", "weight")
    if not named_edges.rows:
        return endpoints.selectExpr(
            "name AS node", "name AS community", "1L AS community_size"
        )

    nodes = add_row_numbers(
        endpoints.groupBy("name").agg(F.sum("weight").alias("degree")), ["name"], "node"
    )
    names = nodes.select("node", "name")
    total = 2 * named_edges.totals["weight"]
    indexed_edges = named_edges.df
    for endpoint in ("a", "b"):
        indexed_edges = slim_skew_join(
            indexed_edges, names.toDF(f"node_{endpoint}", endpoint), [endpoint]
        )
    graph = stage(
        indexed_edges.selectExpr(
            "stack(2, node_a, node_b, node_b, node_a) AS (node, other)", "weight"
        ),
        "edges",
    )
    named_edges.discard()

    between = stage(graph.df.withColumnRenamed("node", "community"), "between")
    singletons = stage(nodes.selectExpr("node", "node AS community"), "members")
    best = _CommunityState(singletons, between, _rate(between.df, names, total, 0))
    merge = partial(_merge_communities, names, total)
    local_move = partial(_move_nodes, graph.df, nodes, total)
    steps, improving = count(1), True
    while improving:
        improving = False
        for run_step in (merge, local_move):
            for step in steps:
                candidate = run_step(best, step)
                gain = candidate.modularity - best.modularity
                best, rejected = (candidate, best) if gain > 0 else (best, candidate)
                rejected.discard()
                if gain < min_gain:
                    break
                # Merging runs to convergence, so retry it only if local moves then improved the assignment.
                improving = run_step is local_move

    members = best.members.df.join(names, "node")
    stats = members.groupBy("community").agg(
        F.min("name").alias("first"), F.count("*").alias("community_size")
    )
    return slim_skew_join(members, stats, ["community"]).selectExpr(
        "name AS node", "first AS community", "community_size"
    )
