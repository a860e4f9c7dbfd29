"""Connected components of a graph of any diameter.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is logarithmic in the component size. Each
step is an aggregation and a salted join that spreads the edges of high-degree nodes, so no task
has to hold an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterflow.operators.hot_keys import salted_join
from meterflow.workspace import materialize, scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    joined = salted_join(edges, min_neighbours, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(smallest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined = salted_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (end, is_child)"
    )
    node_status = endpoints.groupBy("end").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` rows, where ``parent`` is the smallest node in the component.

    ``edge_list`` has two columns of node IDs. The smallest node of a component has no row itself.
    """
    oriented = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    with scratch(edge_list.sparkSession) as workspace:
        edges = workspace.keep(oriented.filter("node != parent").distinct())
        while not _is_star_forest(edges):
            edges = workspace.keep(
                _small_star(workspace.keep(_large_star(edges))).distinct()
            )
        return materialize(edges)
