"""Searches over overlapping ranges of the data, to track how the informative features change."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    sort_array,
)

from telltale.functions.calendar import utc_period_start
from telltale.mining.greedy import INITIAL_STATE_EXPRS, STATE_COLUMNS, GreedySearch
from telltale.operators.cells import (
    assign_cells,
    cell_key,
    compute_cell_sizes,
    compute_counts_and_sizes,
    gains_from_counts,
    extract_cell_sizes,
)
from telltale.operators.dataset import Dataset
from telltale.plans.limits import TASK_OCCURRENCES
from telltale.plans.numbering import add_row_numbers
from telltale.plans.pinned import Pinned, broadcast_if_small, materialize
from telltale.plans.scratch import checkpoint_table


def mine_sliding_months(
    dataset: Dataset, k: int, time_col: str, n_months: int
) -> DataFrame:
    """Search each sliding window of ``n_months`` UTC months whose ``last_month`` has baskets.

    Baskets with a null timestamp are excluded.
    """
    dataset.require_size(k)
    dated_baskets = dataset.baskets.where(isnotnull(time_col)).withColumn(
        "month", utc_period_start(time_col, "month")
    )
    months = materialize(
        dated_baskets.select(col("month").alias("last_month")).distinct()
    )
    windows = dated_baskets.withColumn(
        "last_month", explode(array(*[add_months("month", i) for i in range(n_months)]))
    )
    windows = windows.join(months.joinable, "last_month", "left_semi")
    search = GreedySearch.by(Dataset(windows, dataset.vocabulary), "last_month", k)
    return search.trace(search.run()).withColumnRenamed("group", "last_month")


def mine_growing_corpus(dataset: Dataset, shards: DataFrame, k: int) -> DataFrame:
    """Search the cumulative corpus as of each ``shard``, once it has more than ``k`` features.

    The vocabulary must be in first-seen order by shard. Each corpus's ``n_features`` then have the
    lowest ids, so a feature from a later shard, which has zero gain there, loses every tie against them.
    """
    new_features = shards.selectExpr("shard", "0L AS n_new").unionByName(
        dataset.vocabulary.entries.table.selectExpr("shard", "1L AS n_new")
    )
    shard_counts = new_features.groupBy("shard").agg(F.sum("n_new").alias("n_new"))
    cumulative_counts = add_row_numbers(
        shard_counts, ["shard"], "n_before", span="n_new"
    )
    stages = add_row_numbers(
        cumulative_counts.table.selectExpr("shard", "n_before + n_new AS n_features"),
        ["shard"],
        "stage",
    )
    baskets_with_stage = dataset.baskets.join(
        stages.joinable.select("shard", "stage"), "shard"
    )
    search = CumulativeSearch.by(
        Dataset(baskets_with_stage, dataset.vocabulary), "stage", k
    )
    steps = search.trace(search.run_stages(stages.rows)).withColumnRenamed(
        "group", "stage"
    )
    return steps.join(stages.joinable, "stage").where(f"n_features > {k}").drop("stage")


class CumulativeSearch(GreedySearch):
    """Greedy searches numbered from 0, where search ``i`` covers the baskets with ``group <= i``.

    Searches that have selected the same itemset share one aggregation: a basket is counted once per
    distinct itemset, for the first search that includes it, and the counts are rolled up into later searches.
    """

    def run_stages(self, n_stages: int) -> Pinned:
        """Search every non-empty stage, starting from the empty set, and return the final state."""
        baskets = self.dataset.baskets
        sizes = (
            baskets.selectExpr("group", "weight", "size(features) + 1 AS load")
            .union(self.dataset.spark.range(n_stages).selectExpr("id", "0L", "0"))
            .groupBy("group")
            .agg(F.sum("weight").alias("n"), F.sum("load").alias("load"))
        )
        cumulative_sizes = add_row_numbers(sizes, ["group"], "n_before", span="n")
        stages = add_row_numbers(
            cumulative_sizes.table, ["group"], "load_before", span="load"
        ).where("n_before + n > 0")
        # Small stages have noisy gains and would need many passes. Stages whose combined load
        # fits within the per-task limit each run entirely in a single task.
        is_small = f"(load_before + load) * (group + 1) <= {TASK_OCCURRENCES.of(self.dataset.spark)}"
        n_small = stages.highest(expr(f"IF({is_small}, group + 1, 0)"))
        small_dataset = Dataset(
            baskets.where(f"group < {n_small}"), self.dataset.vocabulary
        )
        small_state = GreedySearch.by(
            small_dataset,
            expr(f"explode(sequence(group, {n_small - 1}L))"),
            self.n_steps,
        ).run()
        large_stages = stages.table.where(f"group >= {n_small}")
        initial_state = self._opening(
            large_stages.selectExpr(
                "group AS search",
                "group",
                "n_before + n AS n_baskets",
                *INITIAL_STATE_EXPRS,
            )
        )
        *_, final_state = self.passes(materialize(initial_state, n_stages))
        return Pinned(
            final_state.table.select(STATE_COLUMNS).union(
                small_state.table.select(STATE_COLUMNS)
            ),
            stages.rows,
        )

    def _sizes(self, searches: Pinned, members: str, width: int) -> DataFrame:
        return self._running_sums(searches, members, width, compute_cell_sizes)

    def _gains(self, searches: Pinned, width: int) -> DataFrame:
        counts = checkpoint_table(
            self._running_sums(searches, "chosen", width, compute_counts_and_sizes)
        )
        sizes = broadcast_if_small(
            extract_cell_sizes(counts), searches.total("n_cells")
        )
        return gains_from_counts(
            counts.join(sizes, ["search", *cell_key(counts)]), ["search"]
        )

    def _pool_offers(self, searches: Pinned, width: int, pool_size: int) -> DataFrame:
        """Group searches by itemset and best next feature, and give each group its last search's candidate pool."""
        candidates = super()._pool_offers(searches, width, pool_size)
        candidates = materialize(candidates, searches.rows * (pool_size + 1)).table
        search_groups = (
            candidates.where("rank_no = 1")
            .join(searches.joinable, "search")
            .groupBy(sort_array("chosen"), "feature_id")
            .agg(F.max("search").alias("search"), collect_list("search").alias("team"))
        )
        shared_pools = search_groups.join(
            candidates.where("pooled").selectExpr("search", "feature_id AS leader"),
            "search",
        ).selectExpr(
            "explode(team) AS search", "leader AS feature_id", "true AS pooled"
        )
        return (
            candidates.drop("pooled")
            .join(shared_pools, ["search", "feature_id"], "full")
            .fillna(False, "pooled")
        )

    def _running_sums(
        self,
        searches: Pinned,
        members: str,
        width: int,
        count_fn: Callable[..., DataFrame],
    ) -> DataFrame:
        member_ids = (
            sort_array(members)
            .cast(f"array<{self.dataset.vocabulary.id_type}>")
            .alias("member_ids")
        )
        search_groups = materialize(
            searches.table.groupBy(member_ids).agg(
                collect_list("search").alias("team")
            ),
            searches.rows,
        ).table
        n_pairs = searches.rows * (searches.highest("search") + 1)
        routes = search_groups.selectExpr(
            "*", "explode(sequence(0L, array_max(team))) AS group"
        ).selectExpr(
            "group",
            "member_ids",
            "array_min(filter(team, search -> search >= group)) AS first_search",
        )
        rollup_mapping = search_groups.selectExpr(
            "team", "explode(team) AS first_search"
        ).selectExpr(
            "first_search",
            "explode(filter(team, search -> search >= first_search)) AS search",
        )
        routed_baskets = self.dataset.baskets.join(
            broadcast_if_small(routes, n_pairs), "group"
        )
        counts = count_fn(
            assign_cells(routed_baskets, "member_ids", width), ["first_search"]
        )
        _, *key_cols, count_col = counts.columns
        replicated_counts = counts.join(
            broadcast_if_small(rollup_mapping, n_pairs), "first_search"
        )
        return replicated_counts.groupBy("search", *key_cols).agg(
            F.sum(count_col).alias(count_col)
        )
