"""Exact Jaccard similarity self-join of documents on their word n-grams, using prefix trees.

Spark prunes the corpus in stages without losing any match. Identical sets are deduplicated, and sets with
too little overlap with the rest of the corpus are filtered out. The remaining sets are ordered rarest
n-gram first, grouped by their prefix n-grams, and partitioned into tiles of bounded size. Each tile is
joined using a trie and returns a spanning forest instead of all matching pairs.

An oversized group is first joined within each slice, with the group's most central sets replicated to every
slice. This connects a group of near-duplicates in linear time. A second pass compares only sets that are
still in different components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from telltale.llm.columns import document_key, unique_column_name, with_struct_fields
from telltale.llm.components import find_connected_components, with_component_root
from telltale.llm.prefix_tree import PrefixTree
from telltale.llm.shingles import NgramSimilarity
from telltale.llm.skew import prevent_broadcast, join_salted
from telltale.plans.scratch import Scratch
from telltale.plans.shapes import top_per_group

# Average number of sets and n-grams on each side of a tile.
TILE_SETS = 400
TILE_NGRAMS = 2_000_000
# Number of central sets replicated to every slice of their group.
LEADERS = 16
TILE_KEYS = ["group", "low", "high"]
# Let AQE use a shuffled hash join, avoiding the sort, when runtime statistics show that the smaller side fits.
SPARK_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def jaccard_components(
    docs: DataFrame,
    similarity: NgramSimilarity = NgramSimilarity(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in the row's connected component. ``count_links`` adds ``n_links``,
    the number of other rows it matches directly. This enumerates every match, so the cost is quadratic in
    the size of a near-duplicate group.

    Texts are never truncated, and n-grams are compared by hash. A text that is null, empty or has no words
    matches nothing. Duplicate rows match each other. A row with a null id is matched like any other, and
    its component id is null only if every id in the component is null. Other columns are ignored. Empty
    input gives empty output.
    """
    columns = [
        "document.doc_id AS doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
    ]
    return _assign_components(docs, similarity, count_links).selectExpr(
        *columns, *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: NgramSimilarity = NgramSimilarity()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, with all its columns.

    Null ids sort last. Ties are broken by text hash and then by the other columns, so only one copy of a
    duplicate row is kept. Each text that is null or has no words forms its own component, and long texts
    are never truncated. Other columns may have any names. Empty input gives empty output.
    """
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "rank")
    canonical_keys = (
        _assign_components(docs, similarity)
        .where("document = first")
        .select(col("document").alias(key_col))
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        struct("*").dropFields("text").cast("string")
    )
    # Rank before the join so that each task prunes heavily duplicated rows ahead of the shuffle.
    # Avoid a semi join, which the optimizer would push back below the ranking.
    ranked = docs.withColumn(key_col, document_key()).withColumn(
        rank_col, row_number().over(dedup_window)
    )
    return (
        ranked.where(col(rank_col) == 1)
        .join(canonical_keys.distinct(), key_col)
        .drop(key_col, rank_col)
    )


def _assign_components(
    docs: DataFrame, similarity: NgramSimilarity, count_links: bool = False
) -> DataFrame:
    """Return each row's ``document`` key, set ``size``, observed ``n_links`` and its component's ``first`` key."""
    texts = docs.select(document_key().alias("document"), "text")
    with Scratch(docs.sparkSession, SPARK_CONF) as scratch:
        fingerprints, distinct_sets, candidates = _screen_candidates(
            texts, similarity, scratch
        )
        forest = _build_spanning_forest(
            _build_ranked_sets(texts, candidates, similarity, scratch),
            similarity,
            count_links,
            scratch,
        )
        sets_with_root = scratch.hold(
            with_component_root(
                distinct_sets, "set_id", find_connected_components(forest, scratch)
            )
        )
        canonical_keys = scratch.hold(
            sets_with_root.groupBy("root").agg(
                F.min("document").alias("first"), count("*").alias("n")
            )
        )
        degrees = forest.groupBy(col("a").alias("set_id")).agg(
            F.sum("n_links").alias("outer_links")
        )
        assignments = scratch.hold(
            join_salted(
                sets_with_root.join(degrees, "set_id", "left"),
                canonical_keys,
                "root",
                "n",
                col("set_id"),
            ).selectExpr(
                "fingerprint",
                "copies",
                "first",
                "copies - 1 + coalesce(outer_links, 0) AS n_links",
            )
        )
        return scratch.keep(
            join_salted(
                fingerprints,
                assignments,
                "fingerprint",
                "copies",
                col("document"),
                "left",
            ).selectExpr(
                "document",
                "size",
                "coalesce(first, document) AS first",
                "coalesce(n_links, 0) AS n_links",
            )
        )


def _build_spanning_forest(
    sets: DataFrame, similarity: NgramSimilarity, count_links: bool, scratch: Scratch
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the components, with the observed match count ``n_links`` of each ``a``."""

    def join_tiles(tiles: DataFrame) -> DataFrame:
        by_tile = (
            tiles.select(*TILE_KEYS, "slice", "set_id", "openers")
            .join(sets, "set_id")
            .groupBy(*TILE_KEYS)
        )
        edges = by_tile.applyInArrow(
            lambda tile: _join_tile(tile, similarity.percent),
            "a long, b long, n_links long",
        )
        return scratch.hold(edges)

    memberships = _assign_prefix_groups(sets, similarity, scratch)
    if count_links:
        return join_tiles(
            _build_cross_slice_tiles(
                memberships.withColumn("is_settled", lit(False)), scratch
            )
        )
    with_slice_counts = scratch.hold(
        _with_group_totals(
            memberships, scratch, _compute_slice_count(lit(True)).alias("n_slices")
        )
    )
    oversized_groups = with_slice_counts.where("n_slices > 1")
    intra_slice_edges = join_tiles(
        _build_diagonal_tiles(with_slice_counts, oversized_groups.join(sets, "set_id"))
    )
    if oversized_groups.isEmpty():
        return intra_slice_edges
    roots = find_connected_components(intra_slice_edges, scratch)
    cross_slice_edges = join_tiles(
        _build_cross_slice_tiles(
            _flag_largest_component(oversized_groups.drop("n_slices"), roots, scratch),
            scratch,
        )
    )
    return cross_slice_edges.unionByName(roots.toDF("a", "b"), allowMissingColumns=True)


def _screen_candidates(
    texts: DataFrame, similarity: NgramSimilarity, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row fingerprints, the distinct non-empty sets, and the candidate sets that may match another.

    To find candidates, only the smallest hashes of each set are shuffled (30% of them at an 80% threshold).
    """
    with Scratch(scratch.spark, SPARK_CONF) as local_scratch:
        summaries = with_struct_fields(texts, similarity.summary(col("text"))).drop(
            "text"
        )
        summaries = local_scratch.hold(
            summaries.withColumn("set_id", monotonically_increasing_id())
        )
        distinct_sets = scratch.hold(
            summaries.where("size > 0")
            .groupBy("fingerprint", "size")
            .agg(
                F.min("set_id").alias("set_id"),
                F.min("document").alias("document"),
                count("*").alias("copies"),
            )
        )
        fingerprints = scratch.hold(summaries.select("document", "size", "fingerprint"))
        prefixes = local_scratch.hold(
            summaries.select("set_id", "prefix").join(
                prevent_broadcast(distinct_sets), "set_id", "semi"
            )
        )
        postings = prefixes.select("set_id", explode("prefix").alias("token"))
        shared_postings = postings.join(
            local_scratch.hold(_find_repeated_tokens(postings)), "token", "left_semi"
        )
        overlap_counts = distinct_sets.join(
            shared_postings.groupBy("set_id").agg(count("*").alias("n_shared")),
            "set_id",
        )
        candidates = overlap_counts.where(
            col("n_shared") >= similarity.least_prefix_overlap(col("size"))
        )
        return (
            fingerprints,
            distinct_sets,
            scratch.hold(candidates.select("document", "set_id", "size", "copies")),
        )


def _build_ranked_sets(
    texts: DataFrame,
    candidates: DataFrame,
    similarity: NgramSimilarity,
    scratch: Scratch,
) -> DataFrame:
    """Return the candidates with enough overlap to match, with their shared n-grams as ascending ``ranks``.

    A rank is an n-gram's hash with its top six bits replaced by its log-scaled frequency. N-grams unique
    to one set would sort first and can never match, so they are dropped and only counted in ``size``.
    """
    with Scratch(scratch.spark, SPARK_CONF) as local_scratch:
        candidate_texts = (
            texts.join(prevent_broadcast(candidates), "document")
            .groupBy("set_id")
            .agg(first("text").alias("text"))
        )
        token_sets = local_scratch.hold(
            candidate_texts.select(
                "set_id", similarity.tokens(col("text")).alias("tokens")
            )
        )
        postings = token_sets.select("set_id", explode("tokens").alias("token"))
        ranked = postings.join(
            local_scratch.hold(_find_repeated_tokens(postings)), "token"
        ).selectExpr("set_id", "((floor(log2(n)) - 32) << 58) | (token >>> 6) AS rank")
        sets = ranked.groupBy("set_id").agg(
            sort_array(collect_list("rank")).alias("ranks")
        )
        sets_with_size = sets.join(candidates.drop("document"), "set_id")
        return scratch.hold(
            sets_with_size.where(size("ranks") >= similarity.least_overlap(col("size")))
        )


def _find_repeated_tokens(postings: DataFrame) -> DataFrame:
    return postings.groupBy("token").agg(count("*").alias("n")).where("n > 1")


def _assign_prefix_groups(
    sets: DataFrame, similarity: NgramSimilarity, scratch: Scratch
) -> DataFrame:
    """Return each set's group memberships, with the prefix n-grams (``openers``) that place it in each group.

    The first common n-gram of two matching sets is in the rarest-first prefix of both. Each prefix n-gram
    is assigned to one group, so each match is found in exactly one group. Two rounds of label propagation
    put most of a cluster's prefix n-grams in the same group, so sets are rarely replicated.
    """
    prefix_length = size("ranks") - similarity.least_overlap(col("size")) + 1
    prefix_tokens = explode(F.slice("ranks", 1, prefix_length.cast("int"))).alias(
        "opener"
    )
    postings = scratch.hold(
        sets.select("set_id", size("ranks").alias("weight"), prefix_tokens)
    )

    def propagate_labels(labelled: DataFrame) -> DataFrame:
        token_groups = labelled.groupBy("opener").agg(
            F.min("label").alias("group"), count("*").alias("n")
        )
        return postings.join(scratch.hold(token_groups.where("n > 1")), "opener")

    labels = (
        propagate_labels(postings.withColumn("label", col("set_id")))
        .groupBy("set_id")
        .agg(F.min("group").alias("label"))
    )
    memberships = propagate_labels(postings.join(labels, "set_id")).groupBy(
        "group", "set_id", "weight"
    )
    return scratch.hold(memberships.agg(collect_list("opener").alias("openers")))


def _build_diagonal_tiles(
    memberships: DataFrame, oversized_group_sets: DataFrame
) -> DataFrame:
    """Build one tile per group slice, replicating the leaders (the sets with the most common n-grams) to each."""
    centrality_order = [
        expr("size - weight"),
        col("ranks")[0].desc(),
        xxhash64("set_id"),
    ]
    leaders = top_per_group(
        oversized_group_sets, ["group"], centrality_order, LEADERS
    ).select("group", "set_id", "rank_no")
    slices_expr = "IF(rank_no IS NULL, array(pmod(xxhash64(set_id), n_slices)), sequence(0L, n_slices - 1))"
    slice_assignments = memberships.join(
        leaders, ["group", "set_id"], "left"
    ).withColumn("slice", explode(expr(slices_expr)))
    return slice_assignments.withColumns({"low": col("slice"), "high": col("slice")})


def _flag_largest_component(
    memberships: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``is_settled``: whether a set is in the largest component of its group."""
    with_root = scratch.hold(with_component_root(memberships, "set_id", roots))
    component_sizes = with_root.groupBy("group", "root").count().groupBy("group")
    largest_components = scratch.hold(
        component_sizes.agg(
            max_by("root", "count").alias("main_root"), F.sum("count").alias("n")
        )
    )
    joined = join_salted(with_root, largest_components, "group", "n", col("set_id"))
    return scratch.hold(
        joined.select(*memberships.columns, expr("root = main_root AS is_settled"))
    )


def _build_cross_slice_tiles(memberships: DataFrame, scratch: Scratch) -> DataFrame:
    """Build tiles (``low``, ``high``) pairing each slice of non-``is_settled`` sets once with every slice of its group."""
    is_settled = col("is_settled")
    slice_counts = _compute_slice_count(~is_settled).alias(
        "n_open"
    ), _compute_slice_count(is_settled).alias("n_settled")
    return (
        _with_group_totals(memberships, scratch, *slice_counts)
        .where("n_open > 0")
        .selectExpr(
            "*",
            "IF(is_settled, n_open + pmod(xxhash64(set_id), n_settled), pmod(xxhash64(set_id), n_open)) AS slice",
            "explode(sequence(0L, n_open + IF(is_settled, 0, n_settled) - 1)) AS other",
        )
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
    )


def _with_group_totals(
    memberships: DataFrame, scratch: Scratch, *agg_exprs: Column
) -> DataFrame:
    group_totals = scratch.hold(
        memberships.groupBy("group").agg(count("*").alias("n"), *agg_exprs)
    )
    return join_salted(memberships, group_totals, "group", "n", col("set_id")).drop("n")


def _compute_slice_count(condition: Column) -> Column:
    n_sets = count_if(condition)
    n_ngrams = F.sum(when(condition, col("weight")).otherwise(0))
    return least(n_sets, ceil(greatest(n_sets / TILE_SETS, n_ngrams / TILE_NGRAMS)))


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each matched set ``a``, its component's representative ``b`` and its matching row count within the tile."""
    ids, sizes, copies, slices = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies", "slice")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    build_rows = np.flatnonzero(slices == low)
    probe_rows = np.flatnonzero(slices == high)
    labels = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    if len(build_rows) and len(probe_rows):
        ranks = [row.values.to_numpy() for row in tile["ranks"]]
        prefix_tokens = tile["openers"].combine_chunks().flatten().to_numpy()
        tree = PrefixTree([ranks[row] for row in build_rows], sizes[build_rows])
        for leaf, probe_indices in tree.join(
            [ranks[row] for row in probe_rows],
            sizes[probe_rows],
            percent,
            prefix_tokens,
        ):
            row, matches = build_rows[leaf], probe_rows[probe_indices]
            matches = matches[matches < row] if low == high else matches
            n_links[row] += copies[matches].sum()
            n_links[matches] += copies[row]
            if (labels[matches] != labels[row]).any():
                merged_labels = np.append(labels[matches], labels[row])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
    has_match = n_links > 0
    return pa.table(
        {"a": ids[has_match], "b": labels[has_match], "n_links": n_links[has_match]}
    )
