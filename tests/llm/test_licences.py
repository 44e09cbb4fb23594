"""Tests for licence detection. The notices and SPDX tags are synthetic test data and grant no licence."""

import pytest

from fillgauge.llm import licences, queries
from fillgauge.llm.licence_expressions import UNKNOWN, evaluate, to_postfix
from tests.llm.corpus import assert_matches_sql, documents

TAG = f"{licences.SPDX_TAG.upper()}:"


def test_to_postfix_respects_operator_precedence():
    assert (
        to_postfix("a OR b AND c WITH d OR (e or f) and g")
        == "a b c d with and or e f or g and or".split()
    )


@pytest.mark.parametrize(
    ("expression", "openness"),
    [
        ("MIT", 0.9),
        ("mitre", UNKNOWN),
        ("GPL-2.0+", 0.5),
        ("CC-BY-NC-SA-4.0", 0.2),
        ("MIT OR GPL-3.0-only AND CC-BY-NC-4.0", 0.9),
        ("(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0", 0.2),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND Apache-2.0", 0.6),
        ("Apache-2.0 WITH LLVM-exception */", 0.9),
        ("MIT. And more prose", 0.9),
        ("(" * 5_000 + "ISC" + ")" * 5_000, 0.9),
    ],
    ids=lambda value: str(value)[:40],
)
def test_evaluates_expression_openness(expression, openness):
    assert evaluate(expression).openness == openness


@pytest.mark.parametrize(
    "text",
    ["", "()", "OR MIT", "MIT AND", "(MIT", "(a OR b) WITH c", "a WITH b WITH c"],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        evaluate(text)


@pytest.mark.parametrize(
    ("text", "places", "openness"),
    [
        (
            "é ALL\n\nrights_Reserved!cc-by cc by",
            [(1, "reserved"), (4, "cc-by"), (6, "cc-by")],
            0.0,
        ),
        ("acc by, cc bye, écc by, all rights", [], UNKNOWN),
        ("GNU Lesser General Public License", [(1, "lgpl"), (2, "gpl")], 0.6),
        (
            f"é // {TAG} MIT OR CC-BY-NC-4.0",
            [(1, "cc-by-nc-4.0,mit"), (6, "cc-by-nc"), (6, "cc-by")],
            0.9,
        ),
        (f"{TAG}(ISC)\n{TAG} GPL-2.0-only", [(0, "isc"), (4, "gpl-2.0-only")], 0.5),
        (f"{TAG}\nMIT", [(0, licences.MALFORMED_TAG)], UNKNOWN),
        (licences.SPDX_TAG, [(0, licences.MALFORMED_TAG)], UNKNOWN),
    ],
)
def test_scan_reports_word_offsets_labels_and_openness(text, places, openness):
    result = licences.PhraseScanner(licences.NOTICE_LABELS).scan(text)
    assert [
        (finding["word"], ",".join(finding["labels"])) for finding in result["findings"]
    ] == places
    assert result["openness"] == openness


def test_handles_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "MIT License"),
        (3, "..."),
        (3, "..."),
        (4, "x " * 500_000 + "cc by"),
    ]
    result_df = licences.scan(documents(spark, rows)).select(
        "doc_id", "n_words", "findings.word", "labels"
    )
    assert result_df.collect() == [
        (1, 0, [], []),
        (2, 0, [], []),
        (None, 2, [0], ["mit"]),
        *[(3, 0, [], [])] * 2,
        (4, 500_002, [500_000], ["cc-by"]),
    ]
    assert licences.scan(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.licence_notices(spark, sample_dir), "notice_places", sample_dir
    )
