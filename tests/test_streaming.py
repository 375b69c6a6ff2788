"""Tests for streaming jobs with duplicate rows, late data and mid-batch failures."""

import math
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from telltale.mining.greedy import greedy_passes
from telltale.plans.pinned import create_local_table, materialize
from telltale.sources import stored
from telltale.sources.stored import load
from telltale.sources.tables import SCHEMAS
from telltale.streaming import refresh
from telltale.streaming.edits import (
    EditCleaningJob,
    IncrementalVocabularyJob,
    WordEntropyJob,
)
from telltale.streaming.refresh import ItemsetRefreshJob
from telltale.streaming.watch import (
    TopExtensionsJob,
    RunningCountsJob,
    WeeklyEntropyJob,
)
from tests.helpers import (
    Stop,
    assert_same_rows,
    make_word_set,
    page,
    make_itemset_table,
    fail_before_commit,
    utc,
    make_vocabulary,
)
from tests.model import Baskets

SUNDAY = utc(2024, 3, 10, 23, 59, 59)
MONDAY = utc(2024, 3, 11)
LONG_AGO = utc(2020, 1, 1)
EDIT_BATCHES = (
    [
        (1, 10, MONDAY, "c b"),
        (2, 20, SUNDAY, "b"),
        (2, 20, SUNDAY, "b"),
        (3, 30, SUNDAY, "c"),
    ],
    [
        (1, 10, MONDAY, "c b"),
        (4, 10, LONG_AGO, "a b"),
        (5, 20, MONDAY, None),
        (6, 30, SUNDAY, "b"),
    ],
)
LINE_BATCHES = (
    [(1, 0, SUNDAY, "a b"), (2, 0, MONDAY, "a"), (3, 0, None, "c")],
    [(4, 0, SUNDAY, "b"), (5, 0, None, "a b")],
)


@pytest.fixture
def feed(spark, tmp_path):
    def run_job(job_factory, table_name, rows=None):
        if rows is not None:
            create_local_table(spark, rows, SCHEMAS[table_name]).write.mode(
                "append"
            ).parquet(f"{tmp_path}/feed")
        job = job_factory(str(tmp_path))
        job.start(
            spark.readStream.schema(SCHEMAS[table_name]).parquet(f"{tmp_path}/feed")
        ).awaitTermination()
        return job

    return run_job


def run_with_failure_and_restart(feed, job_factory, table_name, batches, failing_table):
    """Process two batches, fail the second before it commits `failing_table`, then restart the job."""
    feed(job_factory, table_name, batches[0])
    with fail_before_commit(failing_table), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        feed(job_factory, table_name, batches[1])
    return feed(job_factory, table_name)


def stopping_after_update(job_factory):
    """Wrap a job factory so the job fails after all writes for a batch, but before Spark commits that batch."""

    def create_failing_job(job_dir):
        job = job_factory(job_dir)
        original_update = job.update

        def update_then_fail(batch, label):
            original_update(batch, label)
            raise Stop

        job.update = update_then_fail
        return job

    return create_failing_job


def test_each_edit_is_stored_exactly_once(spark, feed):
    job_factory = partial(EditCleaningJob, kept=make_word_set(spark, "abc"))
    with pytest.raises(StreamingQueryException, match="Stop"):
        feed(stopping_after_update(job_factory), "page_edits", EDIT_BATCHES[0])
    baskets_df = feed(job_factory, "page_edits", EDIT_BATCHES[1]).result()
    expected = [(1, ["c", "b"]), (2, ["b"]), (3, ["c"]), (4, ["a", "b"]), (6, ["b"])]
    assert_same_rows(baskets_df.select("edit_id", "items"), expected)


def test_seen_keys_are_compacted_across_restarts_and_still_deduplicate(
    spark, feed, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "FOLD_DELIVERIES", 2)
    job_factory = partial(EditCleaningJob, kept=make_word_set(spark, "a"))
    for edit_id in range(1, 8):
        baskets_df = feed(
            job_factory,
            "page_edits",
            [(edit_id, 10, MONDAY, "a"), (0, 10, SUNDAY, "a")],
        ).result()
    assert_same_rows(baskets_df.select("edit_id"), [(edit_id,) for edit_id in range(8)])
    assert all(
        len(list(tmp_path.glob(f"{subdir}/0*"))) <= 3
        for subdir in ("seen", "seen/_log", "baskets")
    )


def test_vocabulary_ids_are_stable_as_counts_update(spark, feed):
    job = run_with_failure_and_restart(
        feed,
        partial(IncrementalVocabularyJob, kept=make_word_set(spark, "abc")),
        "page_edits",
        EDIT_BATCHES,
        "vocabulary",
    )
    assert_same_rows(
        job.result(),
        [("b", 0, 4, LONG_AGO), ("c", 1, 2, SUNDAY), ("a", 2, 1, LONG_AGO)],
    )


@pytest.mark.parametrize("unwritten", ["pages", "scores"])
def test_replaced_and_deleted_texts_are_retracted(spark, feed, unwritten):
    job = run_with_failure_and_restart(
        feed,
        partial(WordEntropyJob, kept=make_word_set(spark, "abc")),
        "page_edits",
        EDIT_BATCHES,
        unwritten,
    )
    assert_same_rows(job.result(), [("b", 2, 2, 0.0), ("c", 1, 2, math.log(2))])


def test_replayed_batch_is_not_double_counted(spark, feed):
    job_factory = partial(
        RunningCountsJob, sets=materialize(make_itemset_table(spark, ["ab"]))
    )
    with pytest.raises(StreamingQueryException, match="Stop"):
        feed(stopping_after_update(job_factory), "basket_lines", LINE_BATCHES[0])
    expected = [
        (0, ["a", "b"], 2, SUNDAY),
        (0, ["a"], 1, MONDAY),
        (0, ["b"], 1, SUNDAY),
        (0, [], 1, None),
    ]
    assert_same_rows(
        feed(job_factory, "basket_lines", LINE_BATCHES[1]).result(), expected
    )


def test_late_row_updates_its_weekly_window(spark, feed):
    job = run_with_failure_and_restart(
        feed,
        partial(WeeklyEntropyJob, sets=materialize(make_itemset_table(spark, ["a"]))),
        "basket_lines",
        LINE_BATCHES,
        "scores",
    )
    assert_same_rows(
        job.result(),
        [(date(2024, 3, 4), 0, 2, math.log(2)), (date(2024, 3, 11), 0, 1, 0.0)],
    )
    assert job.n_undated() == 2


def test_extension_ranking_covers_all_batches(spark, feed):
    start_sets = materialize(
        make_itemset_table(spark, ["a"]).withColumnRenamed("set_id", "start_id")
    )
    job_factory = partial(
        TopExtensionsJob,
        vocabulary=make_vocabulary(spark, "zcba"),
        sets=start_sets,
        top=5,
    )
    scores = Baskets(["ab", "a", "c", "b", "ab"], "zcba").extensions("a")
    expected = [(0, rank, item, scores[item]) for rank, item in enumerate("bcz", 1)]
    assert_same_rows(
        run_with_failure_and_restart(
            feed, job_factory, "basket_lines", LINE_BATCHES, "counts"
        ).result(),
        expected,
    )


def test_nothing_is_published_until_there_are_enough_features(spark, feed, tmp_path):
    first_page, malformed_page, later_page = (
        page(1, f"<text>{text}</text>") for text in ("c", "a & b", "b")
    )
    job_factory = partial(ItemsetRefreshJob, kept=make_word_set(spark, "abc"), k=1)
    # The second page is intentionally malformed.
    assert_same_rows(
        feed(
            job_factory, "dump_pages", [(1, 1, first_page), (2, 1, malformed_page)]
        ).result(),
        [],
    )
    assert_same_rows(
        feed(job_factory, "dump_pages", [(3, 1, later_page)]).result(),
        [(1, "b", math.log(2), 2)],
    )
    assert_same_rows(load(spark, f"{tmp_path}/quarantine").select("page_no"), [(2,)])


def test_history_is_rescanned_only_from_first_changed_greedy_step(
    spark, feed, monkeypatch
):
    start_sizes, texts = [], []

    def greedy_passes_spy(history, n_steps, start):
        start_sizes.append(len(start))
        return greedy_passes(history, n_steps, start)

    monkeypatch.setattr(refresh, "greedy_passes", greedy_passes_spy)
    job_factory = partial(ItemsetRefreshJob, kept=make_word_set(spark, "abcde"), k=3)
    first_batch = ["b c", "b", "c e", "e", "b d", "e"]
    for batch in (first_batch, [*first_batch, "a b"], ["b d", "b", "d", "e"] * 9):
        texts += batch
        rows = [(0, 1, page(1, f"<text>{text}</text>")) for text in batch]
        expected = Baskets(map(str.split, texts), "abcde").greedy(3)
        assert_same_rows(
            feed(job_factory, "dump_pages", rows).result(),
            [(*step, len(texts)) for step in expected],
        )
    assert start_sizes == [0, 2]


def make_drift_rows(*pairs):
    lines = [
        line
        for first, second in pairs
        for line in ["", first, second, f"{first} {second}"] * 25
    ]
    return [(i, 0, None, line) for i, line in enumerate(lines)]
