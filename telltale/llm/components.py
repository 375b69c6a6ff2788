"""Distributed union-find using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from telltale.plans.scratch import Scratch


def find_connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges between ids ``a`` and ``b``, map each ``node`` to its ``root``, the smallest id in its component.

    Root nodes are omitted. Each iteration attaches every node to its smallest neighbour, applies path
    halving to the resulting forest and moves the remaining edges to the parents, until every component
    is a star. The edge count never grows and no component is collected in one place. Each iteration is
    materialised, so losing an executor costs at most one iteration. Materialising both join sides also
    lets adaptive query execution split the skewed partition of a hot root.
    """
    edges = scratch.hold(
        _orient_edges(links.select("a", "b", lit(True).alias("moved")))
    )
    while not edges.where("moved").isEmpty():
        parents = scratch.hold(
            edges.groupBy("node").agg(F.min("target").alias("parent"))
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("target", "above"), "target", "left"
        )
        updated_edges = joined.selectExpr(
            "if(target = parent, node, parent) AS a",
            "coalesce(above, target) AS b",
            "target != parent OR above IS NOT NULL AS moved",
        )
        edges = scratch.hold(_orient_edges(updated_edges))
    return edges.select("node", col("target").alias("root"))


def with_component_root(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str = "root"
) -> DataFrame:
    """Add the component root of ``node_col`` as ``output_col``. An isolated node is its own root."""
    return df.join(roots.toDF(node_col, output_col), node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .groupBy(greatest("a", "b").alias("node"), least("a", "b").alias("target"))
        .agg(F.max("moved").alias("moved"))
    )
