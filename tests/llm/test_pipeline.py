"""Tests for the corpus pipeline, using synthetic documents with a defect for each stage to catch."""

import pytest

import corpus_pipeline
from telltale.llm.bpe import BytePairCodec
from telltale.plans.pinned import create_local_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, make_prose, with_placeholder_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = ("kept", "row", "n_lines", "contaminated", "document")
FOOTER = make_prose(100, 15)
QUESTION = make_prose(101, 30)
CLEAN_TEXTS = {doc_id: make_prose(doc_id, 150) for doc_id in range(10)} | {
    10: make_prose(10, 50_000),
    None: make_prose(11, 150),
}
CLEAN_TEXTS[0] += f"\n{FOOTER}"
LOW_QUALITY_ROWS = [
    (20, None),
    (21, ""),
    (22, "### ".join(make_prose(22, 150).split())),
    (23, CLEAN_TEXTS[1]),
    (24, CLEAN_TEXTS[2].replace(". ", ".\n")),
    (25, f"{make_prose(25, 150)} {QUESTION}"),
    (26, f"{make_prose(26, 150)}\n{FOOTER}"),
    (27, f"{CLEAN_TEXTS[4]}\n{make_prose(27, 15)}"),
    (28, f"{FOOTER}\n{make_prose(28, 8)}"),
    (29, f"{FOOTER}\n{make_prose(29, 10)}"),
    (3, CLEAN_TEXTS[3]),
]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, CLEAN_TEXTS[None]),
    (3, CLEAN_TEXTS[10]),
    (4, CLEAN_TEXTS[4]),
    (4, CLEAN_TEXTS[4]),
]


def edge_case_documents(spark):
    return with_placeholder_columns(
        create_local_table(
            spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], SCHEMA
        ),
        *CONFLICTING_COLUMNS,
    )


@pytest.mark.parametrize(
    ("texts", "staying"),
    [
        (
            [*CLEAN_TEXTS.items(), *LOW_QUALITY_ROWS],
            CLEAN_TEXTS | {26: make_prose(26, 150), 29: make_prose(29, 10)},
        ),
        ([], {}),
    ],
    ids=["faults", "empty"],
)
def test_pipeline_applies_all_stages_and_retains_clean_documents(
    spark, tmp_path, texts, staying
):
    docs = create_local_table(
        spark,
        [(doc_id, text, None, None, len(text or "")) for doc_id, text in texts],
        SCHEMA,
    )
    with_placeholder_columns(docs, *CONFLICTING_COLUMNS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    documents(spark, [QUESTION]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    decoded = BytePairCodec.from_file().decode(
        corpus_pipeline.run(spark, str(tmp_path))
    )
    expected = [
        (doc_id, text.encode(), len(text), *CONFLICTING_COLUMNS)
        for doc_id, text in staying.items()
    ]
    assert_same_rows(
        decoded.select("doc_id", "decoded", "n_chars", *CONFLICTING_COLUMNS), expected
    )


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.filter_by_quality, EDGE_CASE_ROWS[2:]),
        (corpus_pipeline.deduplicate_lines, EDGE_CASE_ROWS),
        (corpus_pipeline.deduplicate_documents, EDGE_CASE_ROWS[:-1]),
        (corpus_pipeline.decontaminate_documents, EDGE_CASE_ROWS),
    ],
)
def test_each_filter_stage_handles_edge_cases_in_isolation(
    spark, tmp_path, stage, staying
):
    documents(spark, [QUESTION]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result = stage(spark, edge_case_documents(spark), str(tmp_path))
    assert result.columns == edge_case_documents(spark).columns
    assert_same_rows(
        result.select("doc_id", "text", *CONFLICTING_COLUMNS),
        [(*row, *CONFLICTING_COLUMNS) for row in staying],
    )


def test_tokenization_handles_edge_cases_and_overwrites_output_columns(spark):
    docs = with_placeholder_columns(edge_case_documents(spark), "token_ids", "n_tokens")
    encoded = corpus_pipeline.tokenize_documents(spark, docs, "")
    decoded = (
        BytePairCodec.from_file()
        .decode(encoded)
        .selectExpr("doc_id", "decoded", "n_tokens > 0")
    )
    assert_same_rows(
        decoded,
        [
            (doc_id, (text or "").encode(), bool(text))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
