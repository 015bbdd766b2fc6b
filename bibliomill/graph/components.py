"""Connected components by iterative graph contraction.

Each step labels every node with one of its neighbours and merges nodes that share a label. With random priorities the
graph shrinks by a constant fraction per step, regardless of its diameter (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). A hub's neighbours are never collected: it only takes part in a min
aggregation, which is computed map-side, and in joins that can be split across tasks.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bibliomill.operators.skew import skew_join
from bibliomill.sources.scratch import stage
from bibliomill.tasks import ROWS_PER_TASK
from bibliomill.tasks.chains import label_connected


def _choose_labels(edges: DataFrame, step: int) -> DataFrame:
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, label)").groupBy(
        "node"
    )
    if step == 0:
        # Callers link each group to its smallest member, so natural ordering contracts whole groups in one step.
        return neighbours.agg(expr("least(node, min(label)) AS label"))
    best_expr = f"min(struct(xxhash64({step}, label) AS priority, label))"
    # In odd steps a node cannot keep its own label, which merges all leaves of a hub regardless of their priorities.
    if step % 2 == 0:
        best_expr = f"least({best_expr}, struct(xxhash64({step}, node) AS priority, node AS label))"
    return neighbours.agg(expr(f"{best_expr}.label AS label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    edges = edges.filter("a != b")
    for endpoint in ("a", "b"):
        edges = skew_join(edges, labels.toDF(endpoint, f"new_{endpoint}"), [endpoint])
    return (
        edges.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) a", "greatest(new_a, new_b) b")
        .distinct()
    )


def connected_components(edges: DataFrame, task_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Return the ``component`` (its smallest node) and ``component_size`` for each ``node`` in edges ``a``-``b``.

    Nodes are strings or 64-bit integers. Use a self-loop to include an isolated node.
    The graph is contracted until at most ``task_rows`` edges remain, which are then resolved in a single task.
    """
    graph = stage(edges.select("a", "b"), "edges")
    label_tables = []
    for step in count():
        label_tables.append(stage(_choose_labels(graph.df, step), "labels"))
        graph, previous_graph = (
            stage(_contract_edges(graph.df, label_tables[-1].df), "edges"),
            graph,
        )
        previous_graph.discard()
        if graph.rows <= task_rows:
            break

    labels = (
        graph.df.coalesce(1).mapInArrow(label_connected, label_tables[0].df.schema)
        if graph.rows
        else graph.df
    )
    for label_table in reversed(label_tables):
        labels = skew_join(
            label_table.df, labels.toDF("label", "later"), ["label"]
        ).selectExpr("node", "coalesce(later, label) AS label")
    node_labels = stage(labels, "components").df
    for table in (graph, *label_tables):
        table.discard()
    components = node_labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(node_labels, components, ["label"]).drop("label")
