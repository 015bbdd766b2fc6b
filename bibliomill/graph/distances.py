"""Shortest distances between team members by breadth-first search (BFS).

The search runs directly on the membership table, so a team of a thousand costs a thousand rows instead of half a
million edges. The table is staged once. Each level scans it, but shuffles and writes only its own members' rows.
"""

from itertools import count

from pyspark.sql import DataFrame

from bibliomill.graph.components import connected_components
from bibliomill.operators.skew import skew_join, prefilter_by_batch
from bibliomill.sources.scratch import Staged, read_as_single_scan, stage
from bibliomill.tasks import ROWS_PER_TASK
from bibliomill.tasks.chains import walk_outwards

# Collaboration networks have short paths, so a search that reaches this depth is following a long chain.
_DEEP_LEVEL_THRESHOLD = 12


def _filter_reachable(
    memberships: DataFrame, frontier: DataFrame, task_rows: int
) -> DataFrame:
    edges = memberships.selectExpr(
        "member AS a", "min(member) OVER (PARTITION BY team) AS b"
    )
    components = connected_components(edges, task_rows).selectExpr(
        "node AS member", "component"
    )
    reachable = (
        components.join(frontier, "member", "left_semi").select("component").distinct()
    )
    return skew_join(
        memberships,
        skew_join(components, reachable, ["component"], "left_semi"),
        ["member"],
        "left_semi",
    )


def _exclude_visited(memberships: DataFrame, levels: list[Staged]) -> DataFrame:
    return skew_join(
        memberships, read_as_single_scan(levels[:-1]), ["member"], "left_anti"
    )


def _filter_by_shared_key(
    memberships: DataFrame, lookup: Staged, join_key: str
) -> DataFrame:
    candidates = prefilter_by_batch(memberships, lookup.df, [join_key], lookup.rows)
    return skew_join(
        candidates, lookup.df.select(join_key).distinct(), [join_key], "left_semi"
    )


def compute_shortest_distances(
    memberships: DataFrame, sources: DataFrame, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the ``distance`` of each ``member`` reachable from ``sources`` through shared teams.

    ``memberships`` has the columns ``team`` and ``member`` (a string). Each team comes from a single row's array, so
    it fits in one task. BFS levels run as distributed joins. Once the frontier stops growing and at most ``task_rows``
    memberships remain unvisited, a single task finishes the traversal.
    """
    graph = stage(memberships.select("team", "member"), "memberships")
    levels = [stage(sources.selectExpr("member", "0 AS distance"), "frontier")]
    remaining_rows = graph.rows
    for level in count(1):
        teams = stage(
            _filter_by_shared_key(graph.df, levels[-1], "member").select("team"),
            "teams",
        )
        # Any neighbour of the frontier that was already visited must be in one of the last two levels.
        neighbours = (
            _filter_by_shared_key(graph.df, teams, "team").select("member").distinct()
        )
        unvisited = neighbours.join(
            read_as_single_scan(levels[-2:]), "member", "left_anti"
        )
        levels.append(
            stage(unvisited.selectExpr("member", f"{level} AS distance"), "frontier")
        )
        teams.discard()
        previous_frontier, frontier = levels[-2:]
        if not frontier.rows:
            return read_as_single_scan(levels)
        remaining_rows -= teams.rows
        if level == _DEEP_LEVEL_THRESHOLD:
            graph = stage(
                _filter_reachable(
                    _exclude_visited(graph.df, levels), frontier.df, task_rows
                ),
                "memberships",
            )
            remaining_rows = graph.rows
        if remaining_rows <= task_rows and (
            frontier.rows <= previous_frontier.rows or level >= _DEEP_LEVEL_THRESHOLD
        ):
            remaining = skew_join(
                _exclude_visited(graph.df, levels), frontier.df, ["member"]
            ).repartition(1)
            return read_as_single_scan(levels).union(
                remaining.mapInArrow(walk_outwards, "member string, distance int")
            )
