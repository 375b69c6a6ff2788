"""Tests for decision diagrams and the filter audit, checked against running the filters in every order."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import array_contains, col, concat_ws, lit, when

from telltale.llm.decision_diagram import DecisionDiagram
from telltale.llm.definitions import FILTER_STEPS_SQL
from telltale.llm.filter_audit import audit_filters, compute_filter_flags
from telltale.llm.queries import AUDITED_FILTERS, filter_interactions
from telltale.plans.pinned import create_local_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_prose,
    run_duckdb_query,
    with_placeholder_columns,
)

SCHEMA = "mask string, failed array<string>, kept boolean"


def brute_force_audit(rows, names):
    for group in {row[0] or "" for row in rows}:
        group_rows, steps, shapley = (
            [row[1:] for row in rows if (row[0] or "") == group],
            [],
            Counter(),
        )
        for order in permutations(names):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed = [
                    is_good for failed, is_good in remaining if name in (failed or [])
                ]
                remaining = [
                    (failed, is_good)
                    for failed, is_good in remaining
                    if name not in (failed or [])
                ]
                failing = [failed for failed, _ in group_rows if name in (failed or [])]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count([name]),
                )
                steps.append(
                    (name, (group, ",".join(order), step, *counts, removed.count(True)))
                )
                shapley[name] += len(removed)
        yield from ((*row, shapley[name]) for name, row in steps)


def run_audit(spark, rows, names):
    failures = {name: array_contains("failed", name) for name in names}
    return audit_filters(
        create_local_table(spark, rows, SCHEMA),
        failures,
        col("mask"),
        {"good_lost": col("kept")},
    )


@pytest.mark.parametrize("size", range(1, 7))
def test_swaps_visit_every_permutation_and_keep_diagram_reduced(size):
    rng = random.Random(size)
    weights = {rng.randrange(2**size): (rng.randint(1, 2),) for _ in range(12)}
    diagram = DecisionDiagram(size, weights)
    visited_orders = []
    for order in diagram.each_order():
        visited_orders.append(order)
        for mask in range(2**size):
            node = diagram.root
            for filter_index in order:
                node = node.failed if mask >> filter_index & 1 else node.passed
            assert node.weights == weights.get(mask, (0,))
        assert all(
            len({(node.passed, node.failed) for node in level}) == len(level)
            for level in diagram.levels
        )
    assert sorted(visited_orders) == list(permutations(range(size)))


@pytest.mark.parametrize("names", [["short"], ["short", "spam", "copy", "never"]])
def test_audit_matches_brute_force(spark, names):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["en", "en", "de", "", None]),
            [n for n in names[:3] if rng.random() < 0.4],
            is_good,
        )
        for is_good in [True, False, None] * 70
    ]
    rows += [("unjudged", None, True), *[("hopeless", names[:3], True)] * 2]
    assert_same_rows(run_audit(spark, rows, names), brute_force_audit(rows, names))


def test_handles_empty_tables_and_rejects_invalid_arguments(spark):
    assert_same_rows(run_audit(spark, [], ["a", "b"]), [])
    assert_same_rows(compute_filter_flags(documents(spark, [])), [])
    for names in ([], list("abcdefghi")):
        with pytest.raises(ValueError, match="1 to 8 filters"):
            run_audit(spark, [], names)
    with pytest.raises(ValueError, match="named like"):
        audit_filters(spark.range(1), {"a": lit(True)}, lit(""), {"kept": lit(True)})


def test_filter_flags_at_thresholds_and_on_edge_case_rows(spark):
    def make_text(n_distinct, n_words):
        return " ".join(f"w{i % n_distinct}" for i in range(n_words))

    rows = [
        (1, None, "A"),
        (2, "", "AE"),
        (3, make_text(99, 99), "A"),
        (4, make_text(80, 100), ""),
    ]
    rows += [
        (5, make_text(79, 100), "B"),
        (6, "Aéééé\U0001f600éééÉ", "A"),
        (7, "Aéééé\U0001f600ééé", "AC"),
    ]
    rows += [(8, "a|b", "AD"), (9, make_text(10**5, 10**5), "")]
    rows += [
        *[(10, "twice", "A")] * 2,
        (None, "twice", "A"),
        *((doc_id, "twice", "AE") for doc_id in range(11, 300)),
    ]
    extra_cols = ("row", "digest", "copies", "first_id")
    docs = with_placeholder_columns(
        documents(spark, [row[1] for row in rows], [row[0] for row in rows]),
        "is_copy",
        *extra_cols,
    )
    failed = concat_ws(
        "",
        *(when(col(flag_col), letter) for letter, flag_col in AUDITED_FILTERS.items()),
    )
    assert_same_rows(
        compute_filter_flags(docs).select("doc_id", failed, *extra_cols),
        [(row[0], row[2], *extra_cols) for row in rows],
    )


def test_duplicate_labels_are_counted_once(spark, tmp_path):
    documents(spark, [make_prose(1, 20)]).withColumn("lang", lit("en")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = create_local_table(
        spark,
        [(0, 1, None), (0, 1, 0), (None, 1, 1)],
        "doc_id long, quality int, toxic int",
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    first_step_df = filter_interactions(spark, str(tmp_path)).where(
        "filter_order = 'ABCDE' AND step = 1"
    )
    assert_same_rows(
        first_step_df.select("removed", "good_lost", "toxic_lost"), [(1, 1, 0)]
    )


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    assert_same_rows(
        filter_interactions(spark, dataset_dir),
        run_duckdb_query(FILTER_STEPS_SQL, dataset_dir),
    )
