"""Mining jobs that read transaction files and write results to an output directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from telltale.mining.greedy import greedy_passes, mine_greedy
from telltale.mining.two_phase import (
    SHORTLIST_RATIO,
    Proposals,
    best_itemset,
    mine_two_phase,
    mine_two_phase_full,
)
from telltale.operators.dataset import Dataset
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.pinned import create_local_table
from telltale.sources.lines import LineFiles
from telltale.sources.stored import StoredTable, overwrite_table
from telltale.sources.transactions import (
    BLOCK_BYTES,
    parse_baskets,
    read_splits,
    read_word_list,
)

log = logging.getLogger(__name__)


def load_dataset(
    spark: SparkSession,
    data_path: str,
    feature_path: str,
    split_by: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> Dataset:
    """Load a dataset from transaction files and a feature list, adding a ``split`` column if ``split_by`` is set."""
    vocabulary = Vocabulary.from_lines(read_word_list(spark, feature_path))
    if split_by is None:
        return Dataset.from_items(
            parse_baskets(LineFiles(spark, data_path).read()), vocabulary
        )
    return Dataset.from_items(
        read_splits(spark, data_path, split_by, block_bytes), vocabulary, "split"
    )


def run_greedy(dataset: Dataset, k: int, output_dir: str) -> DataFrame:
    """Run greedy search, then write and return the ``steps`` table, including ``n_baskets`` and ``n_features``."""
    steps = mine_greedy(dataset, k)
    return overwrite_table(
        _add_dataset_totals(steps, dataset).coalesce(1), f"{output_dir}/steps"
    )


def run_two_phase(
    dataset: Dataset, k: int, output_dir: str, ratio: int | None = SHORTLIST_RATIO
) -> DataFrame:
    """Run two-phase search by ``split``, write each phase's best itemset to ``phases``, and return the stored ``winner``.

    Recounts ``ratio * k`` candidates, or all of them if ``ratio`` is None. The ``winner`` row also
    includes basket, feature, split and candidate counts.
    """
    candidates = Proposals.search(dataset, k, "split")
    phases = (
        mine_two_phase_full(candidates)
        if ratio is None
        else mine_two_phase(candidates, ratio)
    )
    overwrite_table(phases.coalesce(1), f"{output_dir}/phases")
    best_result = _add_dataset_totals(
        best_itemset(phases),
        dataset,
        n_splits=candidates.routes.rows,
        n_candidates=candidates.count_candidates(),
        n_incomplete=candidates.count_candidates(incomplete_only=True),
    )
    return overwrite_table(best_result, f"{output_dir}/winner")


def resume_greedy(dataset: Dataset, k: int, output_dir: str) -> DataFrame:
    """Resume greedy search until the ``steps`` table has ``k`` steps, and return the table.

    New steps are checkpointed after each pass and tagged with the current ``run_no``. Saved steps
    are never recomputed. Raises ``ValueError`` if they were computed from different inputs.
    """
    dataset.require_size(k)
    table = StoredTable(dataset.spark, f"{output_dir}/steps")
    prior_steps = (
        sorted(table.read().collect(), key=lambda row: row.step) if table.exists else []
    )
    fingerprint = _compute_fingerprint(dataset)
    if any(row.asDict().get("inputs") != fingerprint for row in prior_steps):
        raise ValueError(
            f"the steps in {output_dir} were made from other baskets or features"
        )

    run_no = max((row.run_no for row in prior_steps), default=0) + 1
    schema = "step int, feature_id bigint, item string, entropy double, run_no int, inputs string"
    n_saved = 0
    for steps in greedy_passes(
        dataset, max(k - len(prior_steps), 0), [row.feature_id for row in prior_steps]
    ):
        new_steps = steps.where(f"step > {n_saved}").collect()
        if new_steps:
            rows = [
                (
                    len(prior_steps) + row.step,
                    row.feature_id,
                    row.item,
                    row.entropy,
                    run_no,
                    fingerprint,
                )
                for row in new_steps
            ]
            table.write(
                create_local_table(dataset.spark, rows, schema).coalesce(1), append=True
            )
            n_saved += len(new_steps)
    return table.read()


def _add_dataset_totals(
    df: DataFrame, dataset: Dataset, **extra_totals: int
) -> DataFrame:
    totals = {
        "n_baskets": dataset.n_baskets,
        "n_features": dataset.vocabulary.size,
        **extra_totals,
    }
    log.info("mined with %s", totals)
    return df.withColumns(
        {name: lit(total).cast("bigint") for name, total in totals.items()}
    )


def _compute_fingerprint(dataset: Dataset) -> str:
    """Compute a checksum of the baskets and feature id assignments, independent of row and item order."""
    hashes = dataset.baskets.selectExpr(
        "xxhash64(sort_array(features)) AS hash", "weight"
    ).union(dataset.vocabulary.table.selectExpr("xxhash64(feature_id, item)", "1L"))
    checksum = hashes.selectExpr(
        "sum(cast(hash AS decimal(19)) * cast(weight AS decimal(18)))"
    ).collect()[0][0]
    return f"{dataset.n_baskets}/{dataset.vocabulary.size}/{checksum}"
