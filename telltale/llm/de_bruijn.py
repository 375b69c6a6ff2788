"""Find repeated paths in the de Bruijn graph of a table of word sequences.

Each k-mer is an edge from its first k - 1 words to its last k - 1 words, and each sequence is a walk. The
node between two edges is *nonbranching* if the first is always followed by the second and the second is
always preceded by the first. A *unitig* is a maximal path of repeated edges through such nodes. The start or
end of a walk counts as a branch, so unitigs are acyclic and always traversed in full. The i-th unitig head
in a walk therefore pairs with the i-th tail, and paths of any length are compacted in a fixed number of joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, when

from telltale.llm.skew import prevent_broadcast, join_salted
from telltale.plans.scratch import Scratch


def find_unitig_visits(walks: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per unitig traversal, with ``walk_id``, ``offset`` in the walk, ``unitig`` and ``n_edges``.

    ``walks`` is a materialised table of ``walk_id``, hashed ``kmers`` and the number of ``copies`` of the walk.
    A unitig is identified by its first edge.
    """
    steps = walks.selectExpr(
        "walk_id", "copies", "kmers", "posexplode(kmers) AS (offset, edge)"
    ).selectExpr(
        "walk_id", "copies", "offset", "edge", "get(kmers, offset + 1) AS following"
    )
    with Scratch(scratch.spark, scratch.settings) as graph_scratch:
        unitig_ends = scratch.hold(
            _find_unitig_ends(graph_scratch.hold(_find_repeated_edges(steps)))
        )
    boundary_steps = join_salted(
        steps.select("walk_id", "offset", "edge"),
        unitig_ends,
        "edge",
        "n_steps",
        col("walk_id"),
    )
    running_head_count = count_if("is_head").over(
        Window.partitionBy("walk_id").orderBy("offset")
    )
    numbered_steps = boundary_steps.withColumn("visit_no", running_head_count)
    return (
        numbered_steps.groupBy("walk_id", "visit_no")
        .agg(
            expr("min(offset) AS first_offset"),
            expr("min_by(edge, offset) AS unitig"),
            expr("max(offset) - min(offset) + 1 AS n_edges"),
        )
        .selectExpr("walk_id", "first_offset AS offset", "unitig", "n_edges")
    )


def _find_repeated_edges(steps: DataFrame) -> DataFrame:
    """Return each ``edge`` traversed ``n`` > 1 times, with its ``successor`` if the same edge always follows it."""
    has_unique_successor = expr(
        "count(following) = count(*) AND min(following) = max(following)"
    )
    successor = when(has_unique_successor, F.min("following")).alias("successor")
    edges = steps.groupBy("edge").agg(
        F.sum("copies").alias("n"), count("*").alias("n_steps"), successor
    )
    return edges.where("n > 1")


def _find_unitig_ends(edges: DataFrame) -> DataFrame:
    """Return the edges that start (``is_head``) or end a unitig, dropping interior edges.

    An edge is merged with its successor if their traversal counts are equal. In the full outer join,
    unmatched left rows are tails and unmatched right rows are heads.
    """
    incoming = edges.selectExpr(
        "edge AS tail", "successor AS edge", "n", "n_steps AS tail_steps"
    )
    outgoing = edges.selectExpr("edge AS head", "edge", "n", "n_steps")
    unmatched = (
        incoming.where("edge IS NOT NULL")
        .join(prevent_broadcast(outgoing), ["edge", "n"], "full")
        .where("head IS NULL OR tail IS NULL")
        .unionByName(incoming.where("edge IS NULL"), allowMissingColumns=True)
    )
    return unmatched.groupBy(coalesce("head", "tail").alias("edge")).agg(
        expr("any(head IS NOT NULL) AS is_head"),
        expr("max(coalesce(n_steps, tail_steps)) AS n_steps"),
    )
