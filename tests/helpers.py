"""Test helpers for building small DataFrames and comparing results."""

import math
import random
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrame

from telltale.operators.cleaning import build_word_set
from telltale.operators.dataset import Dataset
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.pinned import create_local_table
from telltale.plans.scratch import override_session_conf
from telltale.sources.deliveries import DeliveryFolder


class Stop(Exception):
    """Raised to simulate a job being killed."""


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order. Floats may differ by one in the ninth decimal place."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_non_float_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_non_float_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def make_word_list(spark, entries):
    return create_local_table(spark, enumerate(entries), "line_no bigint, entry string")


def make_word_set(spark, words):
    return build_word_set(make_word_list(spark, words))


def page(page_id, *texts):
    """Build the XML for a dump page with one revision per text element."""
    revisions = "".join(f"<revision><id>9</id>{text}</revision>" for text in texts)
    return f"<page><id>{page_id}</id>{revisions}</page>"


def make_vocabulary(spark, features):
    return Vocabulary.from_lines(make_word_list(spark, features))


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def make_random_baskets(seed, count, items):
    """Generate baskets skewed toward earlier items, with empty baskets, repeated items and many duplicates of one."""
    rng = random.Random(seed)
    probabilities = {
        item: 0.1 + 0.5 / (1 + rank / 3) for rank, item in enumerate(items)
    }
    baskets = [
        [item for item, p in probabilities.items() if rng.random() < p]
        for _ in range(count)
    ]
    return [
        [] if i % 11 == 5 else baskets[0] * 2 if i % 3 == 0 else basket
        for i, basket in enumerate(baskets)
    ]


def make_basket_table(spark, baskets, splits=None):
    rows = zip(range(len(baskets)), splits or [0] * len(baskets), map(list, baskets))
    return create_local_table(
        spark, rows, "txn_id bigint, split bigint, items array<string>"
    )


def make_itemset_table(spark, sets):
    return create_local_table(
        spark, enumerate(map(sorted, sets)), "set_id bigint, members array<string>"
    )


def make_dataset(spark, baskets, features, splits=None):
    vocabulary = make_vocabulary(spark, features)
    return Dataset.from_items(
        make_basket_table(spark, baskets, splits),
        vocabulary,
        "txn_id",
        "split",
        "items",
    )


def settings(spark, overrides):
    """Return a context manager that overrides session configs, keyed by config name or limit object."""
    return override_session_conf(
        spark, {getattr(key, "key", key): value for key, value in overrides.items()}
    )


def read_plain_lines(folder):
    """Read the lines of a directory's non-hidden files in filename order, without Spark."""
    files = sorted(
        path for path in Path(folder).iterdir() if not path.name.startswith(("_", "."))
    )
    return [line for path in files for line in path.read_text().splitlines()]


def fail_before_commit(name):
    """Patch writes to any folder with this name to fail after writing their files but before committing."""
    original_deliver = DeliveryFolder.deliver

    def patched_deliver(folder, write, since=None, label=""):
        def write_then_fail(path):
            write(path)
            raise Stop

        original_deliver(
            folder,
            write_then_fail if folder.path.endswith(f"/{name}") else write,
            since,
            label,
        )

    return mock.patch.object(DeliveryFolder, "deliver", patched_deliver)


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _close(a, b):
    return (
        math.isclose(a, b, rel_tol=1e-12, abs_tol=1.6e-9)
        if isinstance(a, float) and b is not None
        else a == b
    )
