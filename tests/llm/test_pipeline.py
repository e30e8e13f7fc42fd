"""End-to-end tests for the pipeline and queries, using a corpus of known test cases."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tripmart.llm import queries
from tripmart.session import materialize

QUESTION = generate_text("question", 20)
# Fake credential for testing.
TOKEN = "9f3b" * 10
PLANTED_DOCS = [
    (1, generate_text(1, 3000)),
    (2, f"{generate_text(1, 3000)} again"),
    (3, f"{generate_text(3, 60)} {QUESTION}"),
    (4, f"token={TOKEN} {generate_text(4, 60)}"),
    (5, "buy now " * 40),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = with_conflicting_columns(
        create_documents_df(spark, PLANTED_DOCS + EDGE_CASE_ROWS)
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark = spark.createDataFrame([(0, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_expected_content_and_preserves_schema(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs.select("doc_id").collect())
        )
    assert ids_by_stage == [
        [-1006, 0, 1, 2, 3, 4, 1004, 1004],
        [-1006, 0, 1, 3, 4, 1004],
        *[[-1006, 0, 1, 4, 1004]] * 2,
    ]
    assert (
        docs.filter("doc_id = 4").first().text
        == f"token=[REDACTED] {generate_text(4, 60)}"
    )
    mixed = corpus_pipeline.mix_sources(spark, docs, data_dir)
    assert rows(mixed, "doc_id", "text").keys() == rows(docs, "doc_id", "text").keys()


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_queries_report_known_cases(spark, data_dir):
    def collect_by_id(query):
        return {row.doc_id: tuple(row)[1:] for row in query(spark, data_dir).collect()}

    deduplicated = collect_by_id(queries.substring_dedup)
    assert (deduplicated[2], deduplicated[1001]) == (
        (3001, 3000, digest("again")),
        (0, 0, digest("")),
    )
    spans = "assign:0:46,hex:6:46"
    assert collect_by_id(queries.secret_findings)[4] == (
        1,
        0,
        1,
        digest(spans),
        spans,
        0,
    )
    assert collect_by_id(queries.near_duplicates)[1002] == ("0" * 16, 1001)
    leaks = collect_by_id(queries.benchmark_contamination)
    assert (leaks[3], leaks[None]) == ((True, 1, 1), (False, 0, 0))
    assert collect_by_id(queries.quality_verdicts)[5] == (
        80,
        240,
        0,
        0,
        80,
        True,
        False,
    )


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_held_out_accuracy_on_sample_data(spark, sample_dir, query, label, least):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored = query(spark, sample_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    correct = [row.predicted == row[label] for row in scored if row.held_out]
    assert sum(correct) / len(correct) >= least
