from collections import Counter, defaultdict
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from fillgauge.llm import language, queries
from fillgauge.llm.language import UNDETERMINED
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

EXAMPLES = [
    (lang, generate_text(seed, seed, lang)) for lang in SYLLABLES for seed in range(30)
]


def train(spark, rows, **options):
    return language.train(
        with_conflicting_columns(
            spark.createDataFrame(rows, "lang string, text string")
        ),
        **options,
    )


def reference_code_length(text: str, examples: list[str], order: int) -> float:
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusion."""

    def get_context_pairs(text):
        padded = b"\xff" * order + text.encode()
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for context, byte in (
        pair for example in examples for pair in get_context_pairs(example)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    for context, byte in get_context_pairs(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def identifier(spark):
    return train(spark, [*EXAMPLES, (None, "no language"), ("no text", None)])


def test_code_lengths_match_reference_implementation(identifier, monkeypatch):
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", 7)
    texts = [
        generate_text(99, 20),
        "",
        "k",
        generate_text(98, 20, "south"),
        "ka 東京 unknown",
        "ri",
    ]
    by_language = [
        [text for lang, text in EXAMPLES if lang == target_lang]
        for target_lang in identifier.trees
    ]
    expected = [
        [
            reference_code_length(text, examples, identifier.order)
            for examples in by_language
        ]
        for text in texts
    ]
    np.testing.assert_allclose(identifier.code_lengths(pa.array(texts)), expected)


def test_pruned_model_respects_max_grams_and_stays_normalized(spark):
    pruned = train(spark, EXAMPLES, order=3, max_grams=300)
    assert (
        50
        < sum(
            len(level.grams) for tree in pruned.trees.values() for level in tree.levels
        )
        <= 300
    )
    for context in (b"ven", b"a s", b"???"):
        ngrams = np.array(
            [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
        )
        assert np.exp2(-pruned.trees["north"].bits(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_documents(spark, identifier):
    mostly_south = f"{generate_text(1, 100_000)} {generate_text(2, 400_000, 'south')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ 🙂"),
        (None, "kari"),
        *[(4, "méñi")] * 2,
        (5, mostly_south),
    ]
    actual = language.identify_languages(documents(spark, rows), identifier).collect()
    assert actual[:3] == [(doc_id, UNDETERMINED, 0.0, None) for doc_id in (1, 2, 3)]
    assert [row[:2] for row in actual[3:]] == [
        (None, "north"),
        (4, "south"),
        (4, "south"),
        (5, "south"),
    ]
    assert all(0.99 < row.score <= 1 for row in actual[3:])
    assert language.identify_languages(documents(spark, []), identifier).collect() == []


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    docs = documents(spark, [(1, "same")])
    assert language.identify_languages(
        docs, train(spark, [("b", "same"), ("a", "same")])
    ).first()[1:3] == ("a", 0.5)
    assert language.identify_languages(docs, train(spark, [])).first() == (
        1,
        UNDETERMINED,
        0.0,
        None,
    )


def test_query_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    actual = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        n: crc32(str(n).encode()) % 3 == 1 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.98
    )
