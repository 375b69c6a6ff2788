"""Tests for query plans: shuffles, broadcasts and storage of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from telltale.mining.greedy import GreedySearch, greedy_passes, mine_per_group
from telltale.operators.cleaning import clean_texts
from telltale.operators.encoding import unknown_items
from telltale.operators.extensions import score_extensions
from telltale.operators.scores import joint_entropy
from telltale.plans import limits
from telltale.plans.lookups import lookup_array_values
from telltale.plans.numbering import add_row_numbers
from telltale.plans.pinned import create_local_table, materialize
from telltale.plans.scratch import Scratch, new_scratch_path
from telltale.plans.shapes import fan_out
from telltale.queries.inputs import Inputs
from tests.helpers import assert_same_rows, make_dataset, settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return Inputs(spark, f"{data_dir}/sf0.01")


def extract_operator_tree(plan):
    return plan.split("\n\n")[0]


def test_cleaning_runs_once_without_shuffle_or_python_udf(inputs, plan_of):
    plan = plan_of(
        clean_texts(inputs.read("articles"), inputs.kept_words()).select(
            "doc_id", "items"
        )
    )
    assert not any(
        name in extract_operator_tree(plan) for name in ("Exchange", "Python", "Join")
    )
    assert plan.count("regexp_replace") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_all_candidates_are_scored_in_one_scan(inputs, plan_of):
    plan = plan_of(joint_entropy(inputs.baskets(), inputs.candidate_sets()))
    assert (
        extract_operator_tree(plan).count("Scan parquet") == 1
        and plan.count("crc32") == 1
        and "partial_sum" in plan
    )


def test_unknown_items_applies_anti_join_before_aggregation(inputs, plan_of):
    plan = extract_operator_tree(
        plan_of(unknown_items(inputs.baskets(), inputs.features(), "txn_id"))
    )
    assert plan.rindex("HashAggregate") < plan.index("BroadcastHashJoin LeftAnti")


def test_score_extensions_avoids_cross_join(inputs, plan_of):
    plan = plan_of(score_extensions(inputs.dataset("items"), inputs.start_sets()))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_skewed_split_is_not_processed_in_single_task(spark, monkeypatch):
    in_task_groups = []
    original_finish = GreedySearch._finish_in_tasks

    def finish_spy(search, searches):
        in_task_groups.extend(searches.local["group"].to_pylist())
        return original_finish(search, searches)

    monkeypatch.setattr(GreedySearch, "_finish_in_tasks", finish_spy)
    with settings(spark, {limits.TASK_OCCURRENCES: 1000}):
        steps_df = mine_per_group(
            make_dataset(spark, ["a", "b"] * 50, "abc", [0] * 80 + [1, 2] * 10),
            1,
            "split",
        )
    assert sorted(in_task_groups) == [1, 2] and steps_df.count() == 3


def test_ten_greedy_steps_take_at_most_two_passes(inputs):
    with inputs.dataset() as dataset:
        _, *passes = greedy_passes(dataset, 10)
    assert len(passes) <= 2 and passes[-1].count() == 10


def test_materialize_collects_or_broadcasts_only_within_row_limits(spark, plan_of):
    conf = {
        limits.LOCAL_ROWS: 5,
        limits.BROADCAST_ROWS: 10,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf):
        for n_rows, is_local, is_broadcast in [
            (5, True, True),
            (6, False, True),
            (11, False, False),
        ]:
            materialized = materialize(spark.range(n_rows))
            assert (materialized.rows, materialized.local is not None) == (
                n_rows,
                is_local,
            )
            assert (
                "Broadcast"
                in plan_of(spark.range(99).join(materialized.joinable, "id"))
            ) == is_broadcast
            assert materialized.where("id < 2").rows == 2
            assert (materialized.highest("id"), materialized.total("id")) == (
                n_rows - 1,
                sum(range(n_rows)),
            )


def test_row_numbers_are_contiguous_across_partitions(spark, either_plan):
    df = spark.range(300).selectExpr(
        "id % 3 AS major", "-id AS minor", "id % 5 AS size"
    )
    rows = sorted(map(tuple, df.collect()))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(df, ["major", "minor"], "n").table
        offsets_df = add_row_numbers(df, ["major", "minor"], "n", span="size").table
    assert_same_rows(numbered_df, [(*row, i) for i, row in enumerate(rows)])
    assert_same_rows(
        offsets_df,
        [
            (*row, sum(prev_row[2] for prev_row in rows[:i]))
            for i, row in enumerate(rows)
        ],
    )


@pytest.mark.parametrize("keys", [[0, 3, 7, 9], [-1, 3, 7, 2**40]])
def test_lookup_preserves_positions_and_returns_null_for_unknown_keys(
    spark, either_plan, keys
):
    lookup = materialize(
        create_local_table(spark, zip(keys, "abcd"), "key bigint, value string")
    )
    df = create_local_table(
        spark,
        [([keys[3], 5, None, 2**32 + 3, -2, keys[0]],), ([],), (None,)],
        "keys array<bigint>",
    )
    result_df = lookup_array_values(df, "keys", "found", lookup, "key", "value").select(
        "found"
    )
    assert_same_rows(result_df, [(["d", None, None, None, None, "a"],), ([],), (None,)])


@pytest.mark.parametrize("count", [0, 1, 256, 257, 1000])
def test_fan_out_emits_each_index_once_per_row(spark, count):
    assert_same_rows(
        fan_out(spark.range(2), count, "n"),
        [(i, n) for i in range(2) for n in range(count)],
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "counts").startswith(
        "hdfs:///shared/telltale-app/counts-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "counts")


def test_scratch_exit_deletes_temporary_tables_and_preserves_retained_ones(spark):
    with Scratch(spark, {"spark.sql.shuffle.partitions": "3"}) as scratch:
        temp_df = scratch.hold(spark.range(5))
        retained_df = scratch.keep(temp_df.where("id < 2"))
    assert not any(Path(urlparse(file).path).exists() for file in temp_df.inputFiles())
    assert (
        retained_df.count() == 2
        and spark.conf.get("spark.sql.shuffle.partitions") == "4"
    )
