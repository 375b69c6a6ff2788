"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random
from itertools import combinations
from pathlib import Path

import duckdb

from telltale.plans.pinned import create_local_table

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()
COMMON_WORDS = {
    "en": "the of and to in is that it".split(),
    "de": "der die und von zu das mit für".split(),
}
PYTHON_NODES = ("Python", "Arrow", "Pandas")


def words(seed, count, language="en"):
    """Generate synthetic words, about a third of which are stopwords of the given language."""
    rng = random.Random(seed)
    synthetic_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)
    )
    return [
        rng.choice(COMMON_WORDS[language]) if rng.random() < 1 / 3 else word
        for word in synthetic_words
    ]


def make_prose(seed, count, language="en"):
    tokens = words(seed, count, language)
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with up to `n_edits` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**4)}"
    return " ".join(tokens)


def documents(spark, texts, ids=None):
    return create_local_table(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id bigint, text string",
    )


def with_placeholder_columns(df, *names):
    """Append a string literal column for each name, with the name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def collect_sorted_by_id(df, column):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def run_duckdb_query(sql, folder):
    """Run a DuckDB query against the Parquet tables in a directory and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.execute(sql).fetchall()


def plan_uses_python(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in PYTHON_NODES)


def brute_force_components(sets, min_jaccard_percent=80):
    """Return each set's connected component (lowest index) and degree in the Jaccard graph. Empty sets are isolated."""
    adjacency = [[] for _ in sets]
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        passes_size_filter = 100 * min(len(a), len(b)) >= min_jaccard_percent * max(
            len(a), len(b), 1
        )
        if passes_size_filter and 100 * len(a & b) >= min_jaccard_percent * len(a | b):
            adjacency[i].append(j)
            adjacency[j].append(i)
    labels, prev_labels = list(range(len(sets))), None
    while labels != prev_labels:
        prev_labels, labels = labels, [
            min(labels[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    return labels, [len(neighbors) for neighbors in adjacency]
