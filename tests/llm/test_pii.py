"""Tests for regex and CRF-based PII detection. All names, addresses, numbers and passwords here are fictitious."""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from telltale.llm.crf import PackedSequences, SpanTagger, forward_backward, viterbi
from telltale.llm.pii import PiiDetector, sample_negative_examples
from telltale.llm.pii_examples import generate_synthetic_examples, build_seed_examples
from telltale.llm.pii_patterns import find_pattern_spans
from telltale.llm.pii_sentences import parse_labelled_sentence
from telltale.llm.queries import pii_spans, read_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    make_prose,
    with_placeholder_columns,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(text):
    return (
        sum(
            sum(extract_digits(str(digit * (1 + i % 2))))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


FRAGMENTS = [*"a.@ -+0😀", "@b.c", "1.2.", "256", "+1 (2", "3456", "4111111111111111"]
REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
HELD_OUT_TEXT = """\
Patient: [name Alice Wong]
[name John Smith], 42, was admitted on Monday.
The flat was rented by [name Olivia Grant] until June.
After lunch, [name Victor Almeida] showed us the archive.
Nobody had told [name Ruth Kaplan] about the delay.
Tenant: [name Zofia Wieczorek]
[name Henry Adeyemi] scored twice in the second half.
The letter is addressed to [name Claire Dubois] at [address 31 Orchard Road].
"It was worth it," said [name Tamsin Okoro].
Interview with [name Martin Feld], head of the library
[name Bronwen Achterberg], 68, retired last year.
Both [name Simon Park] and [name Julia Novak] voted against.
My landlord, [name Frank Russo], never answers.
A parcel for [name Emma Lund] is waiting downstairs.
We hired [name Dagny Voss] in April.
The Pacific Ocean is wider than the Atlantic.
Flights to Hong Kong leave twice a day.
Topic: Climate Change
South Africa won the final.
He joined Royal Mail after school.
Install Python Launcher before you begin.
The Annual General Meeting Has Been Moved To Next Week
Black Friday falls in November.
They sailed past Cape Horn in a storm.
""".splitlines()


def reference_spans(text):
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(build_seed_examples(spark))


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(some.lists(some.sampled_from(FRAGMENTS), max_size=14))
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    line_no = np.array([1, 1, 2, 4, 4, 4, 4, 7, 7, 7])
    emissions = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    states = viterbi(emissions, transitions, PackedSequences(line_no))
    marginals, transition_counts = forward_backward(
        emissions, transitions, PackedSequences(line_no)
    )
    for tokens in (np.flatnonzero(line_no == line) for line in set(line_no)):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        prev_states = np.c_[np.zeros(len(paths), int), paths[:, :-1]]
        weights = np.exp(
            (emissions[tokens, paths] + transitions[prev_states, paths]).sum(axis=1)
        )
        assert states[tokens].tolist() == paths[weights.argmax()].tolist()
        assert marginals[tokens] == pytest.approx(
            np.einsum("p,pts->ts", weights / weights.sum(), np.eye(3)[paths])
        )
        np.subtract.at(
            transition_counts, (prev_states, paths), weights[:, None] / weights.sum()
        )
    assert transition_counts == pytest.approx(0, abs=1e-9)


def test_tagger_is_accurate_on_unseen_sentences(detector):
    texts, spans = zip(*generate_synthetic_examples(900, seed=1))
    outcomes = [
        (bool(expected), predicted == expected)
        for predicted, expected in zip(detector.tagger.tag(texts, 3.0), spans)
    ]
    assert (
        outcomes.count((True, True)) >= 0.88 * 300
        and outcomes.count((False, False)) <= 6
    )


def test_detects_names_in_hand_written_held_out_sentences(detector):
    texts, spans = zip(*map(parse_labelled_sentence, HELD_OUT_TEXT))
    predicted = {
        (i, span)
        for i, sentence_spans in enumerate(
            detector.tagger.tag(texts, detector.span_cost)
        )
        for span in sentence_spans
    }
    expected = {
        (i, span) for i, sentence_spans in enumerate(spans) for span in sentence_spans
    }
    assert (
        len(predicted & expected) >= 0.8 * len(expected)
        and len(predicted - expected) <= 1
    )


def test_detects_span_much_longer_than_training_spans():
    texts, spans = zip(
        *map(
            parse_labelled_sentence,
            ["the code is [secret 12 34 56] today", "nothing here at all"] * 20,
        )
    )
    text, expected = parse_labelled_sentence(
        f"the code is [secret {' '.join(['78'] * 40)}] today"
    )
    assert SpanTagger.fit(texts, spans).tag([text]) == [expected]


@pytest.mark.parametrize("count", [0, 6])
def test_negative_examples_exclude_potential_pii(spark, count):
    texts = [
        "No id",
        None,
        "",
        "It rains. We stay.\nAsk Ada Quill",
        "It rains. We stay.",
        "call 555",
    ][:count]
    negative_examples = sample_negative_examples(
        documents(spark, texts, [None, *range(5)])
    )
    assert_same_rows(negative_examples, [("It rains. We stay.", [])][:count])


def test_masks_pattern_and_tagger_spans_in_edge_case_texts(spark, detector):
    long_text = make_prose(1, 30_000) + " " + "a" * 300_000 + " " + "7" * 9000
    cases = {
        "😀 Dear Ada Quill, write to a@b.org.": "😀 Dear [NAME], write to [EMAIL].",
        "she lives at 12 Elm Street and\npassword=3fa9c0d1e2b7aa4190": "she lives at [ADDRESS] and\npassword=[SECRET]",
        "call +1 (555) 010-9999 now": "call [PHONE] now",
        "": "",
        None: None,
    }
    assert (
        collect_sorted_by_id(detector.mask(documents(spark, [*cases, *cases])), "text")
        == [*cases.values()] * 2
    )
    (spans,) = collect_sorted_by_id(
        detector.find(documents(spark, [f"{long_text} from 10.0.0.1"])), "spans"
    )
    assert tuple(spans[0]) == ("ip", len(long_text) + 6, len(long_text) + 14, True)


@pytest.mark.parametrize("texts", [[], ["a@b.c"]])
def test_patterns_apply_without_training_examples(spark, texts):
    docs = with_placeholder_columns(documents(spark, texts, [None]), "spans")
    result = PiiDetector.fit(build_seed_examples(spark, 0)).find(docs)
    assert_same_rows(
        result.selectExpr("inline(spans)"), [("email", 0, 5, True)] * len(texts)
    )


def test_query_includes_pattern_spans_and_does_not_flag_plain_prose(spark, data_dir):
    results_by_id = {
        row.doc_id: row for row in pii_spans(spark, f"{data_dir}/sf0.01").collect()
    }
    for doc_id, text, *_ in collect_rows(
        read_table(spark, f"{data_dir}/sf0.01", "documents")
    ):
        spans, row = reference_spans(text), results_by_id[doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert not row.spans or extract_digits(text)
