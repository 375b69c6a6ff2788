"""The Chow-Liu tree: the tree-structured model that best fits the features' joint distribution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from telltale.operators.dataset import Dataset
from telltale.operators.redundancy import compute_mutual_information
from telltale.plans.pinned import create_local_table

MAX_NODES = 1000


def build_dependency_tree(dataset: Dataset, n_nodes: int) -> DataFrame:
    """Return the edges of the maximum mutual information spanning tree over the highest-entropy features.

    Spark counts the feature pairs. Kruskal's algorithm then runs on the collected scores, whose number
    depends only on ``n_nodes``, taking the highest score first and breaking ties by lowest feature id.
    """
    if n_nodes > MAX_NODES:
        raise ValueError(f"a dependency tree may have at most {MAX_NODES} nodes")
    nodes_df = dataset.feature_entropies.table.orderBy(
        desc("entropy"), "feature_id"
    ).limit(n_nodes)
    pairs = compute_mutual_information(dataset, nodes_df).collect()
    component_by_node, edges = {}, []
    for pair in sorted(
        pairs, key=lambda pair: (-pair.information, pair.id_a, pair.id_b)
    ):
        component_a, component_b = (
            component_by_node.get(node, {node}) for node in (pair.id_a, pair.id_b)
        )
        if pair.id_b not in component_a:
            merged = component_a | component_b
            component_by_node.update(dict.fromkeys(merged, merged))
            edges.append((pair.item_a, pair.item_b, pair.n_both, pair.information))
    return create_local_table(
        dataset.spark,
        edges,
        "item_a string, item_b string, n_both bigint, information double",
    )
