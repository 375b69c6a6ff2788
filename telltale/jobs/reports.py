"""Human- and machine-readable TSV reports with the result of each step or phase of a mining run."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, split

from telltale.mining.greedy import mine_greedy
from telltale.mining.two_phase import (
    SHORTLIST_RATIO,
    Proposals,
    best_itemset,
    mine_two_phase,
    mine_two_phase_full,
)
from telltale.operators.dataset import Dataset
from telltale.plans.pinned import create_local_table
from telltale.sources.lines import LineFiles

# The itemset must be the last field because its items may contain tabs.
REPORT_FIELDS = {
    "stage": "string",
    "entropy": "double",
    "n_candidates": "bigint",
    "n_baskets": "bigint",
    "n_features": "bigint",
    "itemset": "string",
}


class StageResult(NamedTuple):
    """The best itemset at one stage of a run. ``members`` and ``entropy`` are None for an empty phase."""

    name: str
    members: list[str] | None
    entropy: float | None
    n_candidates: int | None = None


@dataclass(frozen=True)
class Report:
    """The ordered stage results of a mining run. The last stage is named ``final``."""

    n_baskets: int
    n_features: int
    stages: list[StageResult]

    @classmethod
    def of_greedy(cls, dataset: Dataset, k: int) -> "Report":
        """Run greedy search and return a report with one stage per step."""
        rows = sorted(mine_greedy(dataset, k).collect())
        steps = [
            StageResult(f"step_{row.step}", row.members, row.entropy) for row in rows
        ]
        return cls(
            dataset.n_baskets,
            dataset.vocabulary.size,
            [*steps, steps[-1]._replace(name="final")],
        )

    @classmethod
    def of_two_phase(
        cls, dataset: Dataset, k: int, ratio: int | None = SHORTLIST_RATIO
    ) -> "Report":
        """Run two-phase search by ``split``, recounting ``ratio * k`` candidates, or all if ``ratio`` is None."""
        if ratio is not None and ratio < 1:
            raise ValueError(f"the shortlist ratio must be at least 1, not {ratio}")
        candidates = Proposals.search(dataset, k, "split")
        phases = (
            mine_two_phase_full(candidates)
            if ratio is None
            else mine_two_phase(candidates, ratio)
        )
        n_incomplete = candidates.count_candidates(incomplete_only=True)
        n_recounted = n_incomplete if ratio is None else min(n_incomplete, ratio * k)
        candidate_counts = {
            1: candidates.count_candidates() - n_incomplete,
            2: n_recounted,
        }
        best = {row.phase: (row.members, row.entropy) for row in phases.collect()}
        stages = [
            StageResult(f"phase_{phase}", *best.get(phase, (None, None)), n)
            for phase, n in candidate_counts.items()
        ]
        final = StageResult("final", *best[best_itemset(phases).first().phase])
        return cls(dataset.n_baskets, dataset.vocabulary.size, [*stages, final])

    def lines(self) -> list[str]:
        """Return a TSV header and one line per stage, with missing values as empty fields."""

        def format_stage(stage: StageResult) -> str:
            entropy = "" if stage.entropy is None else f"{stage.entropy:.9f}"
            n_candidates = "" if stage.n_candidates is None else stage.n_candidates
            itemset = " ".join(stage.members or [])
            return "\t".join(
                map(
                    str,
                    (
                        stage.name,
                        entropy,
                        n_candidates,
                        self.n_baskets,
                        self.n_features,
                        itemset,
                    ),
                )
            )

        return ["\t".join(REPORT_FIELDS), *map(format_stage, self.stages)]

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the report as a single file in the directory ``path``, overwriting any existing text."""
        lines = create_local_table(
            spark, enumerate(self.lines()), "line_no int, line string"
        )
        LineFiles(spark, path).write(
            lines.coalesce(1).sortWithinPartitions("line_no"), "line"
        )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report into a DataFrame with one row per stage."""
    fields = split("value", "\t", len(REPORT_FIELDS))
    columns = (
        nullif(fields[i], lit("")).cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(REPORT_FIELDS.items())
    )
    return (
        spark.read.text(path)
        .where(col("value") != "\t".join(REPORT_FIELDS))
        .select(*columns)
    )
