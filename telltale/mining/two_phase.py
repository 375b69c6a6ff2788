"""Two-phase mining: search each split independently, merge the splits' counts, and recount a shortlist.

Each split takes k - 1 greedy steps and *proposes* every one-feature extension of that *prefix*. A
candidate that all splits propose is *complete*: its merged counts cover all baskets (phase 1). The
others have only a partial entropy, and the top-ranked ones are recounted on all baskets (phase 2).

Splits with the same prefix are aggregated together. A prefix's extensions are scored from sparse
feature counts, or pruned if none can reach the shortlist. Only the few candidates shared by
different prefixes need their own count tables. Multiple sizes k share one search and merge.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
)

from telltale.functions.bits import filter_by_mask
from telltale.functions.entropy import TIE_MARGIN, entropy_contribution, round_entropy
from telltale.functions.literals import array_literal
from telltale.functions.sets import format_itemset, add_member
from telltale.mining.greedy import GreedySearch
from telltale.operators.blocks import score_viable_extensions, score_sets
from telltale.operators.cells import (
    assign_cells,
    cell_key,
    compute_cell_sizes,
    compute_counts_and_sizes,
    compute_extension_gains,
    require_single_row_baskets,
    extract_cell_sizes,
)
from telltale.operators.dataset import Dataset
from telltale.operators.extensions import best_extensions, extended
from telltale.operators.scores import joint_entropy
from telltale.plans.pinned import (
    Pinned,
    broadcast_if_small,
    create_local_table,
    materialize,
)
from telltale.plans.running import run_concurrently
from telltale.plans.scratch import checkpoint_table
from telltale.plans.shapes import top_per_group

SHORTLIST_RATIO = 2
# Number of prefixes per size that a full recount extends first, to set the pruning threshold for the rest.
N_TOP_PREFIXES = 4


@dataclass(frozen=True)
class Proposals:
    """Candidate itemsets proposed by the splits of a dataset.

    ``prefixes`` has one row per distinct prefix: ``prefix_no``, ``k``, sorted ``member_ids`` and
    ``members``, the ``n_splits`` that found it and the number of baskets ``covered`` by them.
    ``routes`` maps each ``split`` to its ``prefix_no`` and ``member_ids``.
    """

    dataset: Dataset
    split: Column
    sizes: list[int]
    prefixes: Pinned
    routes: Pinned

    @classmethod
    def search(
        cls, dataset: Dataset, sizes: int | Sequence[int], split: Column | str
    ) -> "Proposals":
        """Find each split's prefix for one or more itemset sizes."""
        sizes = [sizes] if isinstance(sizes, int) else sorted(set(sizes))
        split = col(split) if isinstance(split, str) else split
        require_single_row_baskets(dataset.baskets)
        for k in sizes:
            dataset.require_size(k)
        searches = GreedySearch.by(dataset, split, sizes[-1] - 1).run()
        split_prefixes = searches.table.withColumn(
            "k", explode(array_literal(sizes, "int"))
        ).selectExpr(
            "group AS split",
            "search",
            "k",
            "sort_array(slice(chosen, 1, k - 1)) AS member_ids",
            "n_baskets",
        )
        distinct_prefixes = split_prefixes.groupBy("k", "member_ids").agg(
            expr(f"min(search * {sizes[-1]} + k) AS prefix_no"),
            expr("count(*) AS n_splits"),
            expr("sum(n_baskets) AS covered"),
        )
        decoded_prefixes = dataset.vocabulary.items_of(
            distinct_prefixes, "member_ids", "members"
        )
        n_routes = searches.rows * len(sizes)
        prefixes = materialize(
            decoded_prefixes.withColumn("members", sort_array("members")), n_routes
        )
        routes = split_prefixes.join(prefixes.joinable, "member_ids").select(
            "split", "prefix_no", "member_ids"
        )
        return cls(dataset, split, sizes, prefixes, materialize(routes, n_routes))

    @property
    def max_k(self) -> int:
        return self.sizes[-1]

    def split_counts(self) -> DataFrame:
        """Return, per ``split``, the count ``n`` of every observed ``projection`` of the ``members`` it proposes."""
        counts = checkpoint_table(
            compute_counts_and_sizes(
                self._cells(self.routes, self.max_k - 1), ["split", "prefix_no"]
            )
        )
        # Wrap the split in a struct, which is never null, to make the join key null-safe.
        counts = counts.withColumn("split", struct("split"))
        join_keys = ["split", "prefix_no", *cell_key(counts)]
        members_in_id_order = self.dataset.vocabulary.items_of(
            self.prefixes.table, "member_ids", "members"
        )
        sizes = (
            extract_cell_sizes(counts)
            .join(
                broadcast_if_small(members_in_id_order, self.prefixes.rows).select(
                    "prefix_no", "members"
                ),
                "prefix_no",
            )
            .withColumn("held", sort_array(filter_by_mask("members", cell_key(counts))))
        )
        projection_counts = array(
            struct(add_member("held", "item").alias("projection"), expr("n_with AS n")),
            struct(expr("held AS projection"), expr("n - coalesce(n_with, 0) AS n")),
        )
        return (
            self.dataset.vocabulary.extensions_of(sizes)
            .join(counts, [*join_keys, "feature_id"], "left")
            .select(
                "split.split",
                add_member("members", "item").alias("members"),
                inline(projection_counts),
            )
            .where("n > 0")
        )

    def candidates(self, ratio: int | None = None) -> DataFrame:
        """Return each distinct proposal with its ``n_splits``, ``covered``, ``complete`` and ``partial_entropy``.

        Partial entropy counts the baskets of the proposing splits but divides by the total basket count,
        so it is exact if the candidate is complete. If ``ratio`` is given, incomplete candidates
        that provably aren't in the top ``ratio * k`` may be pruned.
        """
        n_baskets = self.dataset.n_baskets
        prefixes, shared = run_concurrently(
            self.dataset.spark, self._scored_prefixes, lambda: self._shared
        )
        if ratio is not None:
            prefixes = prefixes.where(
                (col("covered") == n_baskets)
                | self._may_be_shortlisted(prefixes, ratio)
            )
        routes = materialize(
            self.routes.table.join(prefixes.joinable, "prefix_no", "left_semi"),
            self.routes.rows,
        )
        cells = self._cells(routes, self.max_k - 1)
        gains = compute_extension_gains(
            cells,
            ["prefix_no"],
            compute_cell_sizes(cells, ["prefix_no"]),
            prefixes.total("n_cells"),
        )
        scored = (
            self.dataset.vocabulary.extensions_of(prefixes.table)
            .join(shared.joinable, ["prefix_no", "feature_id"], "left_anti")
            .join(gains, ["prefix_no", "feature_id"], "left")
            .withColumn("share", expr(f"share + coalesce(nats, 0) / {n_baskets}"))
        )
        columns = ["k", "member_ids", "members", "n_splits", "covered"]
        scored = extended(scored).select(*columns, "share")
        shared = shared.where(f"covered = {n_baskets}") if ratio == 0 else shared
        if shared.rows:
            scored = scored.unionByName(
                self._score_shared(shared).select(*columns, "share")
            )
        derived_cols = {
            "complete": col("covered") == n_baskets,
            "partial_entropy": round_entropy("share"),
        }
        return scored.withColumns(derived_cols).drop("share")

    def count_candidates(self, incomplete_only: bool = False) -> int:
        """Count the distinct proposals without scanning the baskets."""
        predicate = f"covered < {self.dataset.n_baskets}" if incomplete_only else "true"
        n_extensions = expr(
            f"IF({predicate}, {self.dataset.vocabulary.size}L - size(member_ids), 0)"
        )
        # Deduplicate shared candidates: each was counted once per prefix, and none of those prefixes covers all baskets.
        duplicate_correction = expr(
            f"int(proposal_no = candidate_no AND {predicate}) - 1"
        )
        return self.prefixes.total(n_extensions) + self._shared.total(
            duplicate_correction
        )

    def entropy_bounds(self) -> DataFrame:
        """Compute bounds on each candidate's exact entropy, counting only the prefixes on all baskets.

        An itemset's entropy is at least that of its prefix, and at most that plus the added feature's marginal entropy.
        """
        prefixes = score_sets(self.dataset, self.prefixes, "prefix_no").select(
            "members", "entropy"
        )
        marginal_entropies = self.dataset.feature_entropies.joinable.select(
            "feature_id", col("entropy").alias("own_entropy")
        )
        return (
            self.dataset.vocabulary.extensions_of(
                materialize(prefixes, self.prefixes.rows).table
            )
            .join(marginal_entropies, "feature_id")
            .groupBy(add_member("members", "item").alias("members"))
            .agg(
                expr("max(entropy) AS lower_bound"),
                expr("min(entropy + own_entropy) AS upper_bound"),
            )
            .withColumn("upper_bound", round_entropy("upper_bound"))
        )

    @cached_property
    def _shared(self) -> Pinned:
        """The (``prefix_no``, ``feature_id``) proposals whose candidate is also proposed by another prefix."""
        # Two prefixes extend to the same itemset only if they differ in exactly one member and each adds the other's.
        subsets = self.prefixes.table.selectExpr(
            "prefix_no", "member_ids", "explode(member_ids) AS own"
        ).selectExpr("prefix_no", "array_remove(member_ids, own) AS core", "own")
        other_subsets = broadcast_if_small(
            subsets.selectExpr("core", "own AS feature_id"),
            self.prefixes.rows * self.max_k,
        )
        proposals = (
            subsets.join(other_subsets, "core")
            .where("feature_id != own")
            .select("prefix_no", "feature_id")
            .distinct()
            .join(self.prefixes.joinable, "prefix_no")
            .join(self.dataset.vocabulary.joinable, "feature_id")
        )
        # An itemset of k members has at most k prefixes, which bounds the window partition size.
        itemset_window = Window.partitionBy("member_ids")
        window_aggs = {
            "n_prefixes": count("*").over(itemset_window),
            "n_splits": F.sum("n_splits").over(itemset_window),
            "covered": F.sum("covered").over(itemset_window),
            "candidate_no": F.min("proposal_no").over(itemset_window),
        }
        numbered = proposals.selectExpr(
            "*",
            f"prefix_no * {self.dataset.vocabulary.size} + feature_id AS proposal_no",
        )
        return materialize(
            extended(numbered).withColumns(window_aggs).where("n_prefixes > 1")
        )

    def _scored_prefixes(self) -> Pinned:
        partial_entropies = self._entropy_shares(
            self.routes, "prefix_no", self.max_k - 1
        )
        return materialize(
            partial_entropies.join(self.prefixes.joinable, "prefix_no"),
            self.prefixes.rows,
        )

    def _may_be_shortlisted(self, prefixes: Pinned, ratio: int) -> Column:
        """Build a predicate for prefixes whose unshared extensions can rank in the top ``ratio * k``.

        Each extension scores at least its prefix's partial entropy, and at most ln 2 more per basket covered.
        The best prefix therefore sets a threshold, provided it has enough unshared extensions to fill the shortlist.
        """
        if not ratio:
            return lit(False)
        max_shared_features = self.dataset.vocabulary.size - (ratio + 1) * self.max_k
        if (
            self._shared.rows > max_shared_features
            and self._shared.table.select("feature_id").distinct().count()
            > max_shared_features
        ):
            return lit(True)
        thresholds = [
            prefixes.highest(expr(f"IF(k = {k}, share, 0)")) - TIE_MARGIN
            for k in self.sizes
        ]
        threshold = map_from_arrays(
            array_literal(self.sizes, "int"), array_literal(thresholds, "double")
        )[col("k")]
        return expr(f"share + ln(2) * covered / {self.dataset.n_baskets}") >= threshold

    def _score_shared(self, shared: Pinned) -> DataFrame:
        proposals = shared.joinable.select("prefix_no", "candidate_no", "member_ids")
        routes = materialize(
            self.routes.table.select("split", "prefix_no").join(proposals, "prefix_no")
        )
        distinct_candidates = shared.joinable.where("proposal_no = candidate_no")
        return self._entropy_shares(routes, "candidate_no", self.max_k).join(
            distinct_candidates, "candidate_no"
        )

    def _entropy_shares(self, routes: Pinned, key: str, width: int) -> DataFrame:
        sizes = compute_cell_sizes(self._cells(routes, width), [key]).groupBy(key)
        return sizes.agg(
            entropy_contribution("n", self.dataset.n_baskets).alias("share"),
            count("*").alias("n_cells"),
        )

    def _cells(self, routes: Pinned, width: int) -> DataFrame:
        baskets = self.dataset.baskets.select(
            self.split.alias("own_split"), "features", "weight"
        )
        member_ids = col("member_ids").cast(f"array<{self.dataset.vocabulary.id_type}>")
        routed_baskets = baskets.join(
            routes.joinable.withColumn("member_ids", member_ids),
            expr("own_split <=> split"),
        )
        return assign_cells(routed_baskets, "member_ids", width)


def select_top_candidates(proposals: Proposals, ratio: int = SHORTLIST_RATIO) -> Pinned:
    """Select the best complete candidate and the top ``ratio * k`` incomplete ones per ``k``, each with a ``rank_no``."""
    sort_cols = [desc("partial_entropy"), format_itemset("members")]
    max_shortlist_size = max(1, ratio * proposals.max_k)
    ranked = top_per_group(
        proposals.candidates(ratio), ["k", "complete"], sort_cols, max_shortlist_size
    )
    return materialize(
        ranked.where(f"rank_no <= IF(complete, 1, {ratio} * k)"),
        proposals.max_k * (max_shortlist_size + 1),
    )


def recount(dataset: Dataset, top_candidates: Pinned) -> DataFrame:
    """Add the exact ``entropy`` and the ``phase``. The baskets are scanned only if a candidate is incomplete."""
    scored = top_candidates.table.where("complete").selectExpr(
        "*", "partial_entropy AS entropy", "1 AS phase"
    )
    shortlist = top_candidates.where("NOT complete")
    if not shortlist.rows:
        return scored
    recounted = joint_entropy(dataset.baskets, shortlist).withColumn("phase", lit(2))
    return scored.unionByName(recounted.select(scored.columns))


def mine_two_phase(proposals: Proposals, ratio: int = SHORTLIST_RATIO) -> DataFrame:
    """Return the best ``members`` and their ``entropy`` for each ``k`` and ``phase`` that has candidates."""
    return _select_best_per_phase(
        recount(proposals.dataset, select_top_candidates(proposals, ratio)),
        proposals.max_k,
    )


def mine_two_phase_full(proposals: Proposals) -> DataFrame:
    """Like ``mine_two_phase``, but rank all incomplete candidates by their exact entropy."""
    dataset = proposals.dataset
    complete = create_local_table(
        dataset.spark, [], "k int, phase int, members array<string>, entropy double"
    )
    if proposals.count_candidates() > proposals.count_candidates(incomplete_only=True):
        complete = recount(dataset, select_top_candidates(proposals, ratio=0))
    partial_prefixes = proposals.prefixes.where(f"covered < {dataset.n_baskets}")
    if not partial_prefixes.rows:
        return _select_best_per_phase(complete, proposals.max_k)
    extensions = _score_extensions_with_pruning(
        dataset, partial_prefixes, len(proposals.sizes)
    )
    extensions = extensions.select(
        "k", add_member("members", "item").alias("members"), "entropy"
    )
    incomplete = extensions.join(complete, "members", "left_anti").withColumn(
        "phase", lit(2)
    )
    return _select_best_per_phase(
        complete.unionByName(incomplete, allowMissingColumns=True), proposals.max_k
    )


def best_itemset(phase_results: DataFrame) -> DataFrame:
    """Return the highest-``entropy`` itemset per ``k``. Ties prefer phase 2, then the formatted itemset that sorts first."""
    return top_per_group(
        phase_results,
        ["k"],
        [desc("entropy"), desc("phase"), format_itemset("members")],
        1,
    ).drop("rank_no")


def _score_extensions_with_pruning(
    dataset: Dataset, prefixes: Pinned, n_sizes: int
) -> DataFrame:
    """Score extensions using branch and bound. The result includes the best incomplete ones for each ``k``.

    An itemset's entropy is at most the sum of its parts' entropies. The prefixes with the highest upper
    bounds are extended first to set a threshold. The others are counted only if their upper bound can
    reach it, and are then extended only with features whose marginal entropy can make up the difference.
    """
    marginal_entropies = dataset.feature_entropies
    members = prefixes.table.select("prefix_no", explode("members").alias("item")).join(
        marginal_entropies.joinable, "item"
    )
    upper_bounds = members.groupBy("prefix_no").agg(
        F.sum(col("entropy") + TIE_MARGIN).alias("entropy")
    )
    prefixes_with_bounds = materialize(
        prefixes.table.select("prefix_no", "k", "members").join(
            upper_bounds, "prefix_no"
        ),
        prefixes.rows,
    )
    top_bounds = top_per_group(
        prefixes_with_bounds.table,
        ["k"],
        [desc("entropy"), "prefix_no"],
        N_TOP_PREFIXES,
    )
    top_prefixes = materialize(
        prefixes.table.join(top_bounds, "prefix_no", "left_semi"),
        n_sizes * N_TOP_PREFIXES,
    )
    # Two different prefixes share at most one extension, so at least one of a prefix's top two is incomplete.
    top_extensions = best_extensions(dataset, top_prefixes, top=2, ties_by_text=True)
    if top_prefixes.rows == prefixes.rows:
        return top_extensions
    thresholds = (
        top_extensions.where("rank_no = 2")
        .groupBy("k")
        .agg(F.max("entropy").alias("floor"))
    )

    def prune_prefixes(scored: DataFrame) -> Pinned:
        required_gains = scored.join(
            broadcast_if_small(thresholds, n_sizes), "k"
        ).selectExpr(
            "prefix_no", "k", "members", f"floor - entropy - {2 * TIE_MARGIN}D AS need"
        )
        return materialize(
            required_gains.where(col("need") <= marginal_entropies.highest("entropy")),
            prefixes.rows,
        )

    viable_prefixes = prune_prefixes(
        prefixes_with_bounds.table.join(top_prefixes.joinable, "prefix_no", "left_anti")
    )
    if viable_prefixes.rows:
        viable_prefixes = prune_prefixes(
            score_sets(dataset, viable_prefixes, "prefix_no")
        )
    if not viable_prefixes.rows:
        return top_extensions
    return top_extensions.unionByName(
        score_viable_extensions(dataset, viable_prefixes, "prefix_no"),
        allowMissingColumns=True,
    )


def _select_best_per_phase(scored: DataFrame, max_k: int) -> DataFrame:
    best = top_per_group(
        scored, ["k", "phase"], [desc("entropy"), format_itemset("members")], 1
    )
    return materialize(best.select("k", "phase", "members", "entropy"), 2 * max_k).table
