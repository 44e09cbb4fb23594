"""Tests for the corpus pipeline. All documents, insults and benchmark items are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fillgauge.llm import filters, language, queries
from fillgauge.llm.__main__ import main
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_text(9_000, 30)
CLEAN_DOCS = {
    n: generate_text(n, 100, "south" if n % 2 else "north") for n in range(80)
}
TOXIC_DOCS = {n: f"{generate_text(n, 100)} blarg, blarg!" for n in range(100, 115)}
UNREADABLE_DOCS = {200: None, 201: "", 202: "12 + 34"}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 301: apply_random_edits(CLEAN_DOCS[1], 1, 1)}
CONTAMINATED_DOCS = {
    400: f"{generate_text(400, 50)} {BENCHMARK_ITEM} {generate_text(401, 50)}"
}

EDGE_CASE_DOCS = [
    (None, CLEAN_DOCS[2]),
    (None, None),
    (3, CLEAN_DOCS[3]),
    (3, CLEAN_DOCS[3]),
    (4, generate_text(4, 50_000)),
    (5, "東京の天気"),
]
INPUT_DOCS = [
    *EDGE_CASE_DOCS,
    (0, CLEAN_DOCS[0]),
    (1, CLEAN_DOCS[1]),
    (100, TOXIC_DOCS[100]),
    *UNREADABLE_DOCS.items(),
    *DUPLICATE_DOCS.items(),
    *CONTAMINATED_DOCS.items(),
]
INPUT_DOCS += [(None, TOXIC_DOCS[101]), (None, BENCHMARK_ITEM)]
DROPPED_BY_STAGE = {
    "toxicity": [(100, TOXIC_DOCS[100]), (None, TOXIC_DOCS[101])],
    "language_id": [*UNREADABLE_DOCS.items(), (None, None), EDGE_CASE_DOCS[-1]],
    "near_dedup": [*DUPLICATE_DOCS.items(), (3, CLEAN_DOCS[3])],
    "decontamination": [*CONTAMINATED_DOCS.items(), (None, BENCHMARK_ITEM)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS | TOXIC_DOCS | UNREADABLE_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    )
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": text,
                "lang": text and ("south" if "ñ" in text else "north"),
                "source": None,
            }
            for n, text in texts.items()
        ],
        "labels": [
            {"doc_id": n, "toxic": int(n in TOXIC_DOCS)}
            for n in (*CLEAN_DOCS, *TOXIC_DOCS)
            if n % 5
        ],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("name", DROPPED_BY_STAGE)
def test_each_filter_drops_expected_rows_and_preserves_schema(spark, data_dir, name):
    docs = documents(spark, INPUT_DOCS)
    expected = list(INPUT_DOCS)
    for row in DROPPED_BY_STAGE[name]:
        expected.remove(row)
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows([row[:2] for row in filtered_df.collect()], expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name, stage):
    assert stage(spark, documents(spark, []), data_dir).collect() == []


def test_language_filter_keeps_only_requested_languages(spark, data_dir):
    docs = queries.read(spark, data_dir, "documents")
    filtered_df = filters.filter_by_language(
        docs, language.train(docs), wanted=["south"]
    )
    assert {row.doc_id for row in filtered_df.collect()} == {*range(1, 80, 2), 301}


def test_end_to_end_run_packs_exactly_the_clean_documents(spark, data_dir):
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    ) == list(CLEAN_DOCS)


def test_packing_stage_includes_every_edge_case_row(spark, data_dir):
    pieces = (
        corpus_pipeline.pack_sequences(spark, documents(spark, INPUT_DOCS), data_dir)
        .filter("piece = 0")
        .collect()
    )
    assert_same_rows([row[:1] for row in pieces], [row[:1] for row in INPUT_DOCS])
    assert [row.length for row in pieces if row.doc_id in (200, 201)] == [1, 1]


def test_cli_writes_operator_output(spark, data_dir, tmp_path):
    main(["licence_notices", "--data", data_dir, "--output", str(tmp_path / "notices")])
    assert (
        pq.read_table(tmp_path / "notices").num_rows
        == pq.read_table(f"{data_dir}/documents.parquet").num_rows
    )
