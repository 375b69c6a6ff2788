"""Count the rows that each filter in a cleaning pipeline removes, for every possible filter order.

Spark aggregates the corpus into counts per group (``part``) and failure mask, with partial aggregation before
the shuffle. Each group then has at most 2 ** filters rows regardless of size, from which its decision diagram is built.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from telltale.llm.columns import let, null_to_empty, with_struct_fields, split_words
from telltale.llm.decision_diagram import DecisionDiagram
from telltale.llm.skew import join_salted
from telltale.plans.scratch import Scratch

# Eight filters already produce 322,560 output rows per group.
MAX_FILTERS = 8
STEP_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    group_key: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Return one row per group (``part``), ``filter_order`` (joined ``failures`` names) and 1-based ``step``.

    Each row counts the group's rows that are ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter but removed earlier) and ``unique_fails`` (failing only its filter). Zero counts are included. Each
    condition in ``losses`` adds a count of the removed rows that meet it. ``shapley`` sums the filter's removals
    over all orders; dividing it by the number of orders gives the filter's Shapley value.

    Null conditions are treated as false, and a null group key as the empty string. Duplicate rows are all counted,
    columns of ``df`` cannot collide with output columns, and empty input produces empty output.
    """
    losses = losses or {}
    count_fields = [
        (name, pa.int64()) for name in (*STEP_COUNT_COLUMNS, *losses, "shapley")
    ]
    schema = pa.schema(
        [
            ("part", pa.string()),
            ("filter_order", pa.string()),
            ("step", pa.int32()),
            *count_fields,
        ]
    )
    if not 1 <= len(failures) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(failures)}"
        )
    if len(set(schema.names)) < len(schema):
        raise ValueError(f"a loss can't be named like another result: {list(losses)}")
    filter_names = list(failures)
    mask = sum(
        when(failed, 1 << bit).otherwise(0)
        for bit, failed in enumerate(failures.values())
    )
    weights = array(count("*"), *map(count_if, losses.values()))
    masks = (
        df.groupBy(null_to_empty(group_key.cast("string")), mask)
        .agg(weights)
        .toDF("part", "mask", "weights")
    )

    def audit_group(group: pa.Table) -> pa.Table:
        diagram = DecisionDiagram(
            len(filter_names),
            dict(
                zip(group["mask"].to_pylist(), map(tuple, group["weights"].to_pylist()))
            ),
        )
        step_rows = _steps(diagram, filter_names, separator)
        return pa.table(
            [pa.repeat(group["part"][0], len(step_rows)), *map(list, zip(*step_rows))],
            schema=schema,
        )

    return masks.groupBy("part").applyInArrow(audit_group, from_arrow_schema(schema))


def compute_filter_flags(
    docs: DataFrame,
    min_words: int = 100,
    min_distinct_percent: int = 80,
    max_capital_percent: int = 10,
) -> DataFrame:
    """Replace ``text`` with flags from five common filters, each evaluated on the full text.

    The flags are ``is_short``, ``is_repetitive`` (too few distinct words), ``is_shouting`` (too many A-Z characters),
    ``has_symbols`` (any of ``#$%&*|``) and ``is_copy`` (an exact duplicate, by SHA-256, of a text with a smaller ``doc_id``).

    Null text is treated as empty. Null ids are excluded from the id comparison, and rows with the same
    id are not duplicates of each other. Other columns pass through, and those with the same name as an
    output column are overwritten. Empty input produces empty output.
    """
    text = null_to_empty("text")

    def build_flags(words: Column) -> Column:
        n_words = size(words).cast("long")
        n_distinct = size(array_distinct(words)).cast("long")
        n_chars = length(text).cast("long")
        n_capitals = regexp_count(text, lit("[A-Z]")).cast("long")
        return struct(
            (n_words < min_words).alias("is_short"),
            (100 * n_distinct < min_distinct_percent * n_words).alias("is_repetitive"),
            (100 * n_capitals > max_capital_percent * n_chars).alias("is_shouting"),
            text.rlike(r"[#$%&*|]").alias("has_symbols"),
        )

    flagged = with_struct_fields(docs, let(split_words(text), build_flags))
    with Scratch(docs.sparkSession) as scratch:
        row = struct("*").dropFields("text")
        digest = unhex(sha2(text, 256))
        flagged = scratch.hold(flagged.select(row.alias("row"), digest.alias("digest")))
        groups = flagged.groupBy("digest").agg(
            F.min("row.doc_id").alias("first_id"), count("*").alias("copies")
        )
        duplicate_groups = scratch.hold(groups.where("copies > 1"))
        joined = join_salted(
            flagged, duplicate_groups, "digest", "copies", col("row.doc_id"), "left"
        )
        is_duplicate = expr("coalesce(first_id < row.doc_id, false)")
        return scratch.keep(
            joined.select(
                col("row").withField("is_copy", is_duplicate).alias("row")
            ).select("row.*")
        )


def _steps(
    diagram: DecisionDiagram, filter_names: Sequence[str], separator: str
) -> list[tuple]:
    paths = {order: list(diagram.all_pass_path()) for order in diagram.each_order()}
    # The first filter in an order removes every row that fails it, which gives its total failure count.
    total_fails = {
        filter_index: removed[0] for (filter_index, _, removed), *_ in paths.values()
    }
    unique_fails = {
        filter_index: diagram.failing_only(filter_index)[0]
        for filter_index in total_fails
    }
    shapley: Counter[int] = Counter()
    for path in paths.values():
        shapley.update({filter_index: removed[0] for filter_index, _, removed in path})
    step_rows = []
    for order, path in paths.items():
        order_label = separator.join(
            filter_names[filter_index] for filter_index in order
        )
        for step, (step_filter, (kept, *_), (removed, *loss_counts)) in enumerate(
            path, 1
        ):
            step_rows.append(
                (
                    order_label,
                    step,
                    kept,
                    removed,
                    total_fails[step_filter] - removed,
                    unique_fails[step_filter],
                    *loss_counts,
                    shapley[step_filter],
                )
            )
    return step_rows
