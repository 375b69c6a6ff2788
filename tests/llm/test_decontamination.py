"""Tests for benchmark contamination detection. All questions and names here are made up."""

import random
from collections import defaultdict
from itertools import product

import pytest
import regex

from telltale.llm.decontamination import (
    SENTENCE_STARTERS,
    SLOT_WORDS,
    flag_contamination,
)
from telltale.llm.queries import benchmark_contamination, read_table
from telltale.plans import limits
from tests.helpers import assert_same_rows, collect_rows, settings
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_prose,
    with_placeholder_columns,
)

TEMPLATE = "{0} walks {1} every morning and meets {2} on the way. If {3} keeps {4} pace for {5} days, how far does {6} walk?"
QUESTION = TEMPLATE.format("Tom", "3 miles", "Ann", "Tom", "his", "five", "he")
SHORT_QUESTION = "which gas do green plants absorb"


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def build_views(text):
    """Return (normalised forms, tokens) for the verbatim view and the template view."""
    upper_tokens = regex.findall(r"\p{L}+|\d+", text.upper())
    name_pattern = rf"(?!(?:{'|'.join(SENTENCE_STARTERS)})\b)\p{{Lu}}\p{{Ll}}\p{{L}}*"
    tokens = regex.findall(
        rf"{name_pattern}(?: {name_pattern}){{0,3}}|\p{{L}}+|\d+(?:[.,/]\d+)*", text
    )
    slot_by_word = {word: form for form, words in SLOT_WORDS.items() for word in words}
    forms = [
        (
            "<name>"
            if regex.match(name_pattern, token)
            else "<number>" if token[0].isdigit() else slot_by_word.get(word, word)
        )
        for token, word in zip(tokens, map(str.lower, tokens))
    ]
    return [(upper_tokens, upper_tokens), (forms, tokens)]


def sliding_windows(forms, width):
    return [
        tuple(forms[start : start + width]) for start in range(len(forms) - width + 1)
    ]


def is_consistent(pairs):
    parts = [
        [{part.rstrip("s") for part in token.lower().split()} for token in pair]
        for pair in pairs
    ]
    return all(
        a[1 - i] & b[1 - i]
        for a, b in product(parts, parts)
        for i in (0, 1)
        if a[i] <= b[i]
    )


def holds(document, item, items_by_ngram, is_template):
    """Return whether the document contains the item, comparing n-grams at every offset."""
    (forms, tokens), width = item, min(len(item[0]), 8)
    item_ngrams = sliding_windows(forms, width)
    doc_ngrams = dict(enumerate(sliding_windows(document[0], width)))
    covered = set()
    for offset in range(-len(forms), len(doc_ngrams)):
        starts = [
            start
            for start, ngram in enumerate(item_ngrams)
            if doc_ngrams.get(start + offset) == ngram
        ]
        positions = {start + i for start in starts for i in range(width)}
        anchored = any(
            not is_template or sum(form[0] != "<" for form in item_ngrams[start]) >= 3
            for start in starts
        )
        slots = [
            (tokens[pos], document[1][pos + offset])
            for pos in positions
            if forms[pos] in ("<name>", "<unit>")
        ]
        if anchored and is_consistent(slots):
            covered |= positions
    shared = {
        start + i
        for start, ngram in enumerate(item_ngrams)
        if len(items_by_ngram[ngram]) > 8
        for i in range(width)
    }
    distinctive = set(range(len(forms))) - shared
    return (
        len(covered & distinctive) >= min(13, 0.7 * len(distinctive))
        if distinctive
        else covered == shared
    )


def brute_force_matches(texts, items):
    item_views = list(map(build_views, items))
    items_by_ngram = [defaultdict(set), defaultdict(set)]
    for item, view in product(item_views, (0, 1)):
        for ngram in sliding_windows(item[view][0], min(len(item[view][0]), 8)):
            items_by_ngram[view][ngram].add(tuple(item[view][0]))
    for document in map(build_views, texts):
        yield [
            i
            for i, item in enumerate(item_views)
            if any(holds(document[v], item[v], items_by_ngram[v], v) for v in (0, 1))
        ]


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_flag_contamination_matches_brute_force(spark, broadcast_rows):
    rng, prefix = random.Random(0), make_prose(7, 15)
    items = [
        QUESTION,
        SHORT_QUESTION,
        "Who wrote Paradise Lost?",
        prefix,
        *(f"{prefix} {make_prose(i, 2 + i)}" for i in range(12)),
    ]

    def make_variant():
        names = rng.choices(["Eve", "Eve Adams", "Raj", "Raj Adams"], k=3)
        return TEMPLATE.format(
            names[0], rng.choice(["7 km", "2 days"]), *names[1:], "her", "12", "she"
        )

    def drop_leading_words(text):
        return " ".join(text.split()[rng.randrange(8) :])

    texts = [make_variant() for _ in range(40)] + [
        *items,
        *map(drop_leading_words, items * 3),
        "Who wrote Bleak House?",
    ]
    texts += [replace_random_words(text, seed, 1) for seed, text in enumerate(texts)]
    expected = list(brute_force_matches(texts, items))
    with settings(spark, {limits.BROADCAST_ROWS: broadcast_rows}):
        flagged_df = flag_contamination(
            documents(spark, texts), benchmark(spark, items)
        )
    assert_same_rows(flagged_df.select("doc_id", "item_ids"), enumerate(expected))
    assert 50 < expected.count([]) < len(texts) - 50


def test_flags_short_unspaced_and_slot_heavy_items_but_not_shared_prefixes(spark):
    race = "{} ran {} km in {} minutes, {} 5 km in 30 minutes. Who was faster?"
    apples = "{} has {} apples and gives two of them away. How many apples does {} have left?"
    unspaced = "小明有{}个苹果，他给了小红三个苹果，又从商店买了一些梨，请问小明现在还剩下多少个苹果？"
    prefix = "Read the following question with care and choose the single best answer from those given:"
    items = [
        "Who wrote Paradise Lost?",
        unspaced.format(12),
        race.format("Tom", 3, 20, "Ann"),
    ]
    items += [
        apples.format("Tom", 5, "Tom"),
        *(f"{prefix} {make_prose(seed, 6)}" for seed in range(300)),
    ]
    cases = [
        ("we asked who wrote Paradise Lost and why", [0]),
        ("Who wrote Bleak House?", []),
        (f"这是今天的题目{unspaced.format(12)}答案在后面", [1]),
        (unspaced.format(40), [1]),
        ("昨天他给了小红三个苹果，又从商店买了很多别的东西", []),
        (race.format("Eve", 7, 41, "Raj"), [2]),
        (apples.format("Exercise Eve", 9, "Eve"), [3]),
        (apples.format("Eve Adams", 9, "Eve"), [3]),
        (apples.format("Eve Adams", 9, "Raj"), []),
        (f"{prefix} which of these rivers is longest?", []),
        (items[77], [77]),
    ]
    flagged_df = flag_contamination(
        documents(spark, [text for text, _ in cases]), benchmark(spark, items)
    )
    assert_same_rows(
        flagged_df.select("doc_id", "item_ids"), enumerate(ids for _, ids in cases)
    )


def test_flags_verbatim_and_reparameterised_items_but_not_inconsistent_slots(spark):
    cases = [
        (f"{make_prose(1, 80_000)} {QUESTION} {make_prose(2, 50)}", [0], False),
        (QUESTION.upper().replace(" ", " |\n"), [0], False),
        (
            TEMPLATE.format(
                "Mary Lou", "1,200.5km", "Raj", "Mary Lou", "her", "12", "she"
            ),
            [0],
            True,
        ),
        (TEMPLATE.format("Eve", "7 km", "Raj", "Bob", "her", "12", "she"), [], False),
        (TEMPLATE.format("Eve", "7 km", "Eve", "Eve", "her", "12", "she"), [], False),
        (f"{QUESTION} So, {SHORT_QUESTION}? {QUESTION}", [0, 1], False),
        (
            "Eve walks 7 km to school, and the green plants on the way absorb some gas.",
            [],
            False,
        ),
        (make_prose(3, 500) + " yes or no", [2], False),
        (make_prose(3, 500) + " yes or not", [], False),
        ("", [], False),
        (None, [], False),
    ]
    items = benchmark(spark, [QUESTION, SHORT_QUESTION, "yes or no", "", None])
    flagged_df = flag_contamination(
        documents(spark, [case[0] for case in cases]), items
    )
    expected = [
        (i, bool(ids), ids, reparameterised)
        for i, (_, ids, reparameterised) in enumerate(cases)
    ]
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated", "item_ids", "reparameterised"),
        expected,
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    docs = documents(
        spark, [QUESTION, QUESTION, "clean", SHORT_QUESTION], [1, 1, 1, None]
    )
    docs = with_placeholder_columns(docs, "document", "finding", "coverage")
    flagged_df = flag_contamination(
        docs, benchmark(spark, [QUESTION, QUESTION, SHORT_QUESTION], [5, 5, None])
    )
    expected = [
        (1, True, [5], 1.0),
        (1, True, [5], 1.0),
        (1, False, [], 0.0),
        (None, True, [], 1.0),
    ]
    result_df = flagged_df.select(
        "doc_id", "contaminated", "item_ids", "coverage", "document", "finding"
    )
    assert_same_rows(result_df, [(*row, "document", "finding") for row in expected])


@pytest.mark.parametrize(("texts", "items"), [([], [QUESTION]), ([QUESTION], [])])
def test_empty_tables(spark, texts, items):
    flagged_df = flag_contamination(documents(spark, texts), benchmark(spark, items))
    assert_same_rows(flagged_df.select("contaminated"), [(False,)] * len(texts))


def test_query_matches_substring_search(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    items = sorted(collect_rows(read_table(spark, dataset_dir, "benchmark")))
    actual = {
        row.doc_id: row.item_ids
        for row in benchmark_contamination(spark, dataset_dir).collect()
    }
    for doc_id, text, *_ in collect_rows(read_table(spark, dataset_dir, "documents")):
        normalised = " ".join(text.lower().split())
        assert actual[doc_id] == [
            item_id
            for item_id, item in items
            if " ".join(item.lower().split()) in normalised
        ]
