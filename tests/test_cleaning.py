"""Tests for text cleaning, vocabularies and encodings on small inputs."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from telltale.operators import cleaning, encoding, word_statistics
from telltale.operators.documents import open_document_dataset
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.pinned import create_local_table
from tests import model
from tests.helpers import assert_same_rows, make_basket_table, make_word_list

# All text in this module, including the malformed strings, is synthetic test data.
NORMALIZATION_CASES = {
    "Don't  STOP-me!": "dont stopme",
    "[[New York|NYC]]": "new yorknyc",
    "café 42\n\nNext": "caf 42 next",
    "\ta\tb \r\n": "a\tb",
    "one\r\ntwo": "one\r two",
    "?!": "",
    "\N{KELVIN SIGN}elvin İs\N{NO-BREAK SPACE}x": "elvin sx",
    "\x0b! \x0ca \n b\x00\x1f": "a b",
    None: None,
}


def create_documents(spark, texts):
    return create_local_table(spark, enumerate(texts), "doc_id bigint, text string")


def test_normalization_removes_characters_without_adding_spaces_and_is_idempotent(
    spark,
):
    normalized_df = cleaning.normalize_text(
        create_documents(spark, NORMALIZATION_CASES)
    )
    assert_same_rows(normalized_df, enumerate(NORMALIZATION_CASES.values()))
    assert_same_rows(
        cleaning.normalize_text(normalized_df), enumerate(NORMALIZATION_CASES.values())
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    texts=some.lists(
        some.text("aZ09 \t\n\r\x0b\x0c-é𝔷\x85\\^]"), min_size=30, max_size=60
    )
)
def test_tokenization_matches_reference_model(spark, texts):
    assert_same_rows(
        cleaning.tokenize(create_documents(spark, texts)),
        enumerate(map(model.words, texts)),
    )


def test_word_filtering_uses_exact_matches_and_preserves_order(spark, either_plan):
    dictionary = make_word_list(
        spark,
        ["film", "list", "the", "film", "County", "album ", "a\tb", "", "town", "map"],
    )
    stopwords = make_word_list(spark, ["the", "zzz", "don't", "List"])
    documents_df = create_documents(
        spark, ["The list; a\tb FILM list zzz", "county album", "the", None]
    )
    filtered_df = word_statistics.filter_words(
        documents_df,
        cleaning.build_word_set(dictionary),
        cleaning.build_word_set(stopwords),
    )
    assert_same_rows(
        filtered_df.select("doc_id", "n_words", "n_in_dictionary", "items"),
        [
            (0, 6, 5, ["list", "a\tb", "film", "list"]),
            (1, 2, 0, []),
            (2, 1, 1, []),
            (3, 0, 0, []),
        ],
    )
    allowed_words = cleaning.kept_words(dictionary, stopwords)
    assert_same_rows(
        cleaning.clean_texts(documents_df, allowed_words, min_items=3),
        [(0, ["list", "a\tb", "film"])],
    )
    assert_same_rows(cleaning.clean_texts(documents_df, allowed_words, min_items=4), [])


def test_empty_dictionary_filters_out_all_words(spark):
    allowed_words = cleaning.kept_words(
        make_word_list(spark, []), make_word_list(spark, [])
    )
    assert_same_rows(
        cleaning.clean_texts(
            create_documents(spark, ["a b"]), allowed_words, min_items=0
        ),
        [(0, [])],
    )


def test_vocabulary_ids_follow_first_occurrence_in_word_list(spark, either_plan):
    vocabulary = Vocabulary.from_lines(
        make_word_list(spark, ["b", "", "a ", "b", "A", "a", "c"])
    )
    assert_same_rows(vocabulary.table, enumerate(["b", "a ", "A", "a", "c"]))
    assert_same_rows(
        vocabulary.remaining(["a", "b", "x"]), [(1, "a "), (2, "A"), (4, "c")]
    )


def test_first_seen_orders_by_all_sort_columns_then_item_position(spark, either_plan):
    rows = [
        (2, -7, 0, ["e", "a"]),
        (1, 9, 1, ["d", "c", "f"]),
        (1, 9, 0, ["a", "c"]),
        (1, 3, 5, ["b", "a"]),
    ]
    baskets_df = create_local_table(
        spark, rows, "shard int, page bigint, revision int, items array<string>"
    )
    entries_df = Vocabulary.first_seen(
        baskets_df, ["shard", "page", "revision"]
    ).entries.table
    assert_same_rows(
        entries_df.select("feature_id", "item", "page", "n_baskets"),
        [
            (0, "b", 3, 1),
            (1, "a", 3, 3),
            (2, "c", 9, 2),
            (3, "d", 9, 1),
            (4, "f", 9, 1),
            (5, "e", -7, 1),
        ],
    )


def test_extending_vocabulary_preserves_existing_feature_ids(spark, either_plan):
    baskets_df = make_basket_table(spark, [["z", "b", "y", "z"], [], ["x", "y"]])
    extended_vocabulary = Vocabulary.from_lines(make_word_list(spark, "abcd")).extended(
        baskets_df, ["txn_id"]
    )
    assert_same_rows(extended_vocabulary.table, enumerate("abcdzyx"))
    assert (
        extended_vocabulary.extended(baskets_df, ["txn_id"])
        .since(extended_vocabulary)
        .rows
        == 0
    )


def test_encodings_skip_unknown_and_duplicate_items(spark, either_plan):
    vocabulary = Vocabulary.from_lines(make_word_list(spark, "abcd"))
    baskets_df = make_basket_table(spark, ["dxaxd", "", "ad", "bc"]).drop("split")
    assert_same_rows(
        encoding.encode_feature_ids(baskets_df, vocabulary),
        [(0, [0, 3], 1), (1, [], 0), (2, [0, 3], 0), (3, [1, 2], 0)],
    )
    assert_same_rows(
        encoding.encode_binary(baskets_df, vocabulary),
        enumerate([[1, 0, 0, 1], [0, 0, 0, 0], [1, 0, 0, 1], [0, 1, 1, 0]]),
    )
    assert_same_rows(
        encoding.unknown_items(baskets_df, vocabulary, "txn_id"), [(0, "x", 2)]
    )
    assert_same_rows(
        encoding.weighted_baskets(baskets_df, vocabulary, "txn_id"),
        [(["a", "d"], 2, 0), ([], 1, 1), (["b", "c"], 1, 3)],
    )


def test_document_vocabulary_is_selected_before_stopword_removal(spark):
    documents_df = create_documents(
        spark, ["the yak ox ox ox", "the emu yak", "the", None, "emu ant"]
    )
    with open_document_dataset(documents_df, "doc_id", 4, ["the"]) as dataset:
        assert_same_rows(dataset.vocabulary.table, enumerate(["yak", "emu", "ant"]))
        assert dataset.n_baskets == 3


def test_frequent_words_are_found_when_cardinality_exceeds_sketch_size(spark):
    documents_df = spark.range(20_000).selectExpr(
        "concat('rare', id, IF(id % 10 = 0, ' often', ''), ' always') AS text"
    )
    frequent_words = {
        row.item: row
        for row in word_statistics.approx_frequent_words(
            documents_df, share=0.03, error=0.01
        ).collect()
    }
    assert set(frequent_words) == {"always", "often"}
    assert frequent_words["often"].total_words == 42_000 and frequent_words[
        "often"
    ].estimate == pytest.approx(2000, abs=420)


def test_corpus_without_words_has_no_frequent_words(spark):
    assert_same_rows(
        word_statistics.approx_frequent_words(
            create_documents(spark, [None, "?!"]), share=0.03, error=0.01
        ),
        [],
    )
