"""Tests for quality rules against a pure Python reference implementation and on synthetic low-quality text."""

import math
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from telltale.llm.language_references import fit_references, jensen_shannon_distance
from telltale.llm.quality_rules import QualityRules, apply_quality_rules
from telltale.llm.queries import quality_verdicts, read_table
from telltale.plans import limits
from telltale.plans.pinned import create_local_table
from tests.helpers import assert_same_rows, collect_rows, settings
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_prose,
    plan_uses_python,
    with_placeholder_columns,
    words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def classify_char(char):
    category = unicodedata.category(char)
    if not WORD_PATTERN.match(char):
        return 1
    if category in ("Lu", "Lt"):
        return 2
    return (
        5
        if char in "!#%&*/@[\\]_{}"
        else {"L": 0, "M": 0, "N": 3, "P": 4}.get(category[0], 5)
    )


def relative_frequencies(counter, keys):
    return [counter[key] / counter.total() for key in keys]


def distance(a, b):
    kl_sum = sum(
        p * math.log2(2 * p / sum(pair)) for pair in zip(a, b) for p in pair if p > 0
    )
    return math.sqrt(max(kl_sum / 2, 0))


def compute_reference_profiles(rows):
    profiles = {}
    for lang in {lang for lang, _ in rows}:
        class_counts, word_counts = Counter(), Counter()
        for text in (text for row_lang, text in rows if row_lang == lang):
            doc_classes = Counter(map(classify_char, text))
            tokens = WORD_PATTERN.findall(text)
            is_prose = 10 * (
                doc_classes[0] + doc_classes[1] + doc_classes[4]
            ) >= 9 * len(text) and 10 * doc_classes[0] >= 6 * len(text)
            if is_prose and len(set(tokens)) >= len(tokens) ** 0.7:
                class_counts.update(doc_classes)
                word_counts.update(tokens)
        if word_counts.total() >= 1000:
            common_words = sorted(
                (word for word in word_counts if len(word) <= 7),
                key=lambda word: (-word_counts[word], word),
            )[:20]
            profiles[lang] = (
                word_counts.total(),
                relative_frequencies(class_counts, range(6)),
                common_words,
                relative_frequencies(word_counts, common_words),
            )
    return profiles


def compute_expected_results(rows, rules=QualityRules()):
    """Yield the expected (kept, class_distance, word_distance) for each row."""

    def compare_to_reference(text, reference):
        _, class_freqs, common_words, word_freqs = reference
        tokens = WORD_PATTERN.findall(text)
        class_distance = None
        word_distance = None
        is_match = True
        if len(text) >= rules.min_class_chars:
            class_distance = distance(
                relative_frequencies(Counter(map(classify_char, text)), range(6)),
                class_freqs,
            )
            is_match &= (
                class_distance**2
                <= rules.max_class_distance**2 + rules.class_slack / len(text)
            )
        if len(tokens) >= rules.min_histogram_words:
            word_distance = distance(
                *(
                    [*freqs, 1 - sum(freqs)]
                    for freqs in (
                        relative_frequencies(Counter(tokens), common_words),
                        word_freqs,
                    )
                )
            )
            is_match &= (
                word_distance**2
                <= rules.max_word_distance**2 + rules.word_slack / len(tokens)
            )
        return is_match, class_distance, word_distance

    references = compute_reference_profiles(rows)
    min_fallback_words = rules.min_fallback_share * sum(
        profile[0] for profile in references.values()
    )
    fallbacks = sorted(
        (
            profile
            for profile in references.values()
            if profile[0] >= min_fallback_words and sum(profile[3]) >= 0.15
        ),
        reverse=True,
    )
    for lang, text in rows:
        primary = (
            compare_to_reference(text, references[lang])
            if lang in references
            else (True, None, None)
        )
        is_match, *distances = (
            primary
            if primary[0]
            else next(
                (
                    result
                    for profile in fallbacks
                    if (result := compare_to_reference(text, profile))[0]
                ),
                primary,
            )
        )
        yield is_match and not counts(text)[-1], *distances


def generate_unspaced_text(seed):
    """Generate synthetic Chinese-style text with short clauses."""
    rng = random.Random(seed)
    clauses = (
        "".join(chr(0x4E00 + rng.randrange(900)) for _ in range(rng.randint(3, 7)))
        for _ in range(120)
    )
    return " ".join(f"{first}，{second}。" for first, second in zip(clauses, clauses))


def table(spark, rows):
    return create_local_table(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id bigint, lang string, text string",
    )


@pytest.fixture(scope="module")
def references(spark):
    spam_rows = [("en", "buy " * 500), ("en", make_prose(0, 500).upper())] * 30
    clean_rows = [
        (lang, make_prose(seed, 300, lang))
        for seed in range(10)
        for lang in ("en", "de")
    ]
    return fit_references(table(spark, clean_rows + spam_rows))


def test_computes_metrics_for_edge_case_texts(spark, references):
    texts = [
        None,
        "",
        "\n \n \n",
        "a\na\n a\na\r\nb\x0bc\xa0d <😀>",
        "w " * 9,
        "w " * 9,
        "a b c d e f a b c d e",
    ]
    texts += [
        make_prose(1, 100_000) + " " + make_prose(1, 50),
        " ".join(words(2, 40) + words(2, 5)),
    ]
    docs = with_placeholder_columns(
        table(spark, [(None, text) for text in texts]), "kept", "n_words", "fields"
    )
    result = apply_quality_rules(docs, references)
    expected = [(i, "fields", *counts(text or "")) for i, text in enumerate(texts)]
    assert_same_rows(result.select("doc_id", "fields", *METRIC_COLUMNS), expected)
    assert not plan_uses_python(result)


def test_language_references_reject_spam_and_accept_prose(spark, references):
    prose_words = words(50, 300)
    keywords = [word for word in prose_words if len(word) > 4]
    clean_rows = [
        ("en", make_prose(51, 400)),
        ("en", make_prose(52, 12)),
        ("en", make_prose(53, 400, "de")),
        ("xx", " ".join(keywords)),
    ]
    clean_rows += [("en", make_prose(54, 20) + " 0000 1111 2222 3333")]
    spam_texts = [
        " ".join(prose_words).upper(),
        "### ".join(prose_words),
        " ".join(keywords),
        " ".join(map(str, range(300))),
    ]
    result = apply_quality_rules(
        table(spark, clean_rows + [("en", text) for text in spam_texts]), references
    )
    assert collect_sorted_by_id(result, "kept") == [True] * len(clean_rows) + [
        False
    ] * len(spam_texts)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_each_language_uses_its_own_reference_and_rejects_spam(spark, broadcast_rows):
    keywords = " ".join(word for word in words(50, 300) if len(word) > 4)
    clean_rows = [
        (lang, make_prose(seed, 300, lang or "de"))
        for seed in range(10)
        for lang in ("en", None)
    ]
    clean_rows += [("zh", generate_unspaced_text(seed)) for seed in range(40)] + [
        ("small", generate_unspaced_text(99)),
        ("en", make_prose(9, 400, "de")),
    ]
    rows = [
        *clean_rows,
        ("en", keywords),
        (None, keywords),
        ("zh", generate_unspaced_text(98).replace("，", "###")),
        ("zh", ""),
    ]
    with settings(spark, {limits.BROADCAST_ROWS: broadcast_rows}):
        result = apply_quality_rules(
            with_placeholder_columns(
                table(spark, rows), "reference", "language", "hot_slice"
            )
        )
    verdicts = list(compute_expected_results(rows))
    expected = [(i, *verdict, "language") for i, verdict in enumerate(verdicts)]
    assert_same_rows(
        result.select("doc_id", "kept", "class_distance", "word_distance", "language"),
        expected,
    )
    assert [verdict[0] for verdict in verdicts] == [True] * len(clean_rows) + [
        False
    ] * 4


def test_fit_references_handles_many_languages_and_breaks_ties_alphabetically(spark):
    rows = [
        (f"lang{i}", "to be and be or and lengthier lengthier lengthier")
        for i in range(300)
    ] + [("none", None)]
    references = fit_references(table(spark, rows), common_words=3, min_words=9)
    assert_same_rows(references.groupBy("words").count(), [(["and", "be", "or"], 300)])


def test_jensen_shannon_distance_matches_known_values(spark):
    distances = [
        jensen_shannon_distance(lit([1.0, 0.0]), lit([p, 1 - p]))
        for p in (1.0, 0.0, 0.5)
    ]
    assert_same_rows(
        spark.range(1).select(distances),
        [(0.0, 1.0, math.sqrt(1.5 - 0.75 * math.log2(3)))],
    )


@pytest.mark.parametrize("texts", [[], [make_prose(1, 100)]])
def test_only_base_rules_apply_when_reference_data_is_insufficient(spark, texts):
    result = apply_quality_rules(table(spark, [("en", text) for text in texts]))
    assert_same_rows(
        result.select("kept", "class_distance", "word_distance"),
        [(True, None, None)] * len(texts),
    )


def test_query_matches_brute_force_and_agrees_with_labels(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    verdicts = quality_verdicts(spark, dataset_dir).collect()
    docs = collect_rows(
        read_table(spark, dataset_dir, "documents").select("doc_id", "lang", "text")
    )
    docs_with_expected = zip(docs, compute_expected_results([row[1:] for row in docs]))
    assert_same_rows(
        list(map(tuple, verdicts)),
        [(row[0], *counts(row[2]), *verdict) for row, verdict in docs_with_expected],
    )
    labels_by_id = {
        row.doc_id: row.quality
        for row in read_table(spark, dataset_dir, "labels").collect()
    }
    confusion_matrix = Counter(
        (labels_by_id.get(row.doc_id), row.kept)
        for row in verdicts
        if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 3 * confusion_matrix[0, True]
    )
