"""Tests for toxicity grading. Nonsense words are used as placeholders for insults."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from fillgauge.llm import ordinal, queries, toxicity
from fillgauge.llm.ordinal import SparseRows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

INSULTS_BY_SEVERITY = {0: "", 1: "blarg", 2: "snorf", 4: "snorf GRUMPUS!"}
SEVERITY_LEVELS = [0, 0, 0, 0, 0, 1, 2, 4] * 40


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, grade int")
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, f"{generate_text(n, 10 + n % 70)} {INSULTS_BY_SEVERITY[grade]}")
        for n, grade in enumerate(SEVERITY_LEVELS)
    ]
    return documents(spark, [*rows, rows[5], (None, "blarg"), (1_000, None)])


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_labels = [(None, 4), (0, None), (1, -1), (1_000, 4), (2_000, 4), (7, 0)]
    return toxicity.train(
        examples, labels(spark, [*enumerate(SEVERITY_LEVELS), *invalid_labels])
    )


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    dense = rng.normal(size=(10_000, 3)) * (rng.random((10_000, 3)) < 0.6)
    features = SparseRows(*np.nonzero(dense), dense[dense != 0], dense.shape)
    fitted = ordinal.fit(
        features,
        np.searchsorted(thresholds, dense @ weights + rng.logistic(size=10_000)),
    )
    assert [*fitted.weights, *fitted.thresholds] == pytest.approx(
        weights + thresholds, abs=0.12
    )
    assert fitted.probabilities(features).min() >= 0 and np.allclose(
        fitted.probabilities(features).sum(axis=1), 1
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    unseen_df = documents(
        spark,
        [
            (grade, f"{insult} {generate_text(5_000, 40)}")
            for grade, insult in INSULTS_BY_SEVERITY.items()
        ],
    )
    for row in toxicity.grade(unseen_df, model).collect():
        assert row.grade == row.doc_id == pytest.approx(row.severity, abs=0.2)
        assert row.toxic == (row.p_toxic > 0.5) == (row.doc_id > 0)


def test_generalizes_to_unseen_insult_variants(spark):
    rows = [
        (n, f"{generate_text(n, 40)} {'grumpus' if n % 5 == 0 else 'meadow'}{n}")
        for n in range(200)
    ]
    model = toxicity.train(
        documents(spark, rows),
        labels(spark, [(n, int(n % 5 == 0)) for n in range(200)]),
    )
    unseen_rows = [
        (n, f"{generate_text(5_000, 40)} {word}")
        for n, word in enumerate(["Grumpusses", "meadows", "grum"])
    ]
    assert [
        row.toxic
        for row in toxicity.grade(documents(spark, unseen_rows), model).collect()
    ] == [True, False, False]


def test_model_unpickles_without_package_installed(model):
    script = "import pickle, sys; sys.modules['fillgauge'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(model), check=True
    )


def test_handles_edge_case_documents(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "snorf"),
        *[(4, "kari")] * 2,
        (5, generate_text(1, 300_000) + " snorf" * 99),
    ]
    actual = toxicity.grade(documents(spark, rows), model).collect()
    assert actual[:3] == [(doc_id, 0.0, 0, 0.0, False) for doc_id in (1, 2, 3)]
    assert [(row.doc_id, row.toxic) for row in actual[3:]] == [
        (None, True),
        (4, False),
        (4, False),
        (5, True),
    ]
    assert toxicity.grade(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [(0, 0), (1, 0)]], ids=["no labels", "only clean ones"]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, examples, rows):
    result_df = toxicity.grade(examples, toxicity.train(examples, labels(spark, rows)))
    assert result_df.drop("doc_id").distinct().collect() == [(0.0, 0, 0.0, False)]


def test_binary_labels_yield_grades_that_generalize_to_held_out_documents(
    spark, large_sample_dir
):
    docs = queries.read(spark, large_sample_dir, "documents")
    flags = queries.toxic_flags(spark, large_sample_dir)
    graded_df = toxicity.grade(
        docs, toxicity.train(docs, flags.filter(~queries.held_out(4)))
    )
    rows = graded_df.join(
        flags.filter(queries.held_out(4)).toDF("doc_id", "flag"), "doc_id"
    ).collect()
    assert np.mean([row.toxic for row in rows if row.flag]) > 0.85
    assert np.mean([row.toxic for row in rows if not row.flag]) < 0.01
    assert {row.grade for row in rows} == {0, 1, 2, 3}


def test_query_grades_every_sample_document(spark, sample_dir):
    rows = queries.toxicity_grades(spark, sample_dir).collect()
    assert len(rows) == queries.read(spark, sample_dir, "documents").count()
    assert 0.03 < np.mean([row.toxic for row in rows]) < 0.2
