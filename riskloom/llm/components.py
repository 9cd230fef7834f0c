"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.staging import Stage, compact
from riskloom.operators.skew import join_lookup


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each node in the (``node``, ``peer``) edges to ``root``, its component's smallest node. Self-loops are ignored.

    Each iteration links both endpoints of every edge to the smallest neighbour of either, until every component is
    a star. Path lengths halve per iteration. Neighbours are only aggregated to their minimum, so high-degree nodes
    do not cause skew.
    """
    edges = edges.filter("node != peer").selectExpr(
        "greatest(node, peer) AS node", "least(node, peer) AS peer"
    )
    edges = stage(edges.distinct())
    n_endpoints = 2 * edges.count()
    while True:
        endpoints = edges.selectExpr(
            "inline(array(struct(node, peer), struct(peer AS node, NULL AS peer)))"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("peer").alias("parent"), F.count("*").alias("degree")
        )
        nodes = stage(compact(nodes, n_endpoints))
        n_endpoints, n_unconverged = nodes.selectExpr(
            "sum(degree)", "count_if(parent IS NOT NULL AND degree > 1)"
        ).first()
        if not n_unconverged:
            return nodes.selectExpr("node", "coalesce(parent, node) AS root")
        with_parents = join_lookup(
            edges, nodes.select("node", "parent"), "node", n_rows=n_endpoints
        )
        with_parents = join_lookup(
            with_parents,
            nodes.selectExpr("node AS peer", "parent AS beyond"),
            "peer",
            n_rows=n_endpoints,
        )
        edges = with_parents.selectExpr(
            "explode(array(node, peer)) AS node", "least(parent, beyond) AS peer"
        )
        edges = stage(compact(edges.filter("node != peer").distinct(), n_endpoints))
