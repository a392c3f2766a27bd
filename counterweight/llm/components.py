"""Connected components using joins and aggregations, without ever collecting a node's adjacency list."""

from pyspark.sql import DataFrame

from counterweight.functions.sql import exprs
from counterweight.llm.tables import stage_narrow
from counterweight.operators.relational import proportional_salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``node`` and ``component``, return one row per node with its smallest reachable node.

    That smallest node, the root, has no row of its own. In each iteration a node's smallest neighbour is its parent.
    The node is relinked to its grandparent (path halving), and its other edges move to the parent, which merges trees.
    Every iteration is staged to shared storage, and joins are salted to spread high-degree nodes across tasks.
    """
    while True:
        oriented = edges.selectExpr(
            "greatest(node, component) AS node", "least(node, component) AS component"
        )
        edges = stage_narrow(oriented.filter("node != component").distinct())
        endpoints = edges.selectExpr(
            "stack(2, node, component, component, NULL) AS (node, smaller)"
        )
        nodes = stage_narrow(
            endpoints.groupBy("node").agg(
                *exprs("min(smaller) AS parent", "count(*) AS key_rows")
            )
        )
        # Converged once no node with a parent has any other edge, i.e. every component is a star graph.
        if nodes.filter("parent IS NOT NULL AND key_rows > 1").isEmpty():
            return edges
        with_parents = proportional_salted_join(edges, nodes, "node", "component")
        joined = proportional_salted_join(
            with_parents,
            nodes.toDF("component", "beyond", "key_rows"),
            "component",
            "node",
        )
        edges = joined.selectExpr(
            "IF(component = parent, node, parent) node",
            "coalesce(beyond, component) component",
        )
