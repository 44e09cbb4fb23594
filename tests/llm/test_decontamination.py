"""Tests for benchmark decontamination. All benchmark items in this module are synthetic."""

import re

import numpy as np
import pytest

from fillgauge.llm import queries
from fillgauge.llm.decontamination import detect_contamination, passages
from fillgauge.llm.simhash import HammingIndex, compute_fingerprints
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_fingerprint_is_weighted_majority_per_bit():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=40, dtype=np.uint64)
    weights = rng.integers(1, 17, size=40)
    for start, fingerprint in enumerate(
        compute_fingerprints(
            hashes, weights, np.arange(30), np.arange(30) + 11
        ).tolist()
    ):
        window = list(zip(hashes.tolist(), weights.tolist()))[start : start + 11]
        assert fingerprint == sum(
            1 << bit
            for bit in range(64)
            if sum(w if h >> bit & 1 else -w for h, w in window) > 0
        )


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (3, 4), (11, 4), (23, 6)])
def test_hamming_index_radius_search_matches_brute_force(radius, blocks):
    rng = np.random.default_rng(radius)
    indexed_hashes = np.repeat(rng.integers(2**64, size=150, dtype=np.uint64), 2)
    flip_masks = [
        sum(1 << bit for bit in rng.permutation(64)[: radius + n % 2].tolist())
        for n in range(300)
    ]
    query_hashes = indexed_hashes ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(
        np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    )
    assert (
        sorted(
            np.column_stack(
                HammingIndex(indexed_hashes, radius, blocks).search(query_hashes)
            ).tolist()
        )
        == expected.tolist()
    )


def test_passages_match_brute_force_across_multiple_passes(spark):
    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    items = [(n, generate_text(n, 12 + 5 * n)) for n in range(15)]
    docs = [
        (
            n,
            f"{generate_text(100 + n, n)} {apply_random_edits(items[n % 15][1], n, n % 4)} {generate_text(200 + n, 9)}",
        )
        for n in range(60)
    ]
    expected = []
    for doc_id, words in ((doc_id, text.split()) for doc_id, text in docs):
        for item_id, item_words in ((item_id, text.split()) for item_id, text in items):
            overlap_counts = [
                len(
                    get_shingles(words[i : i + len(item_words)])
                    & get_shingles(item_words)
                )
                for i in range(len(words))
            ]
            if (similarity := max(overlap_counts) / (len(item_words) - 4)) >= 0.8:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        overlap_counts.index(max(overlap_counts)),
                        len(item_words),
                        similarity,
                    )
                )
    actual = passages(
        documents(spark, docs), benchmark(spark, items), bytes_per_pass=2_000
    ).drop("text_hash")
    assert 15 < len(expected) < 60
    assert_same_rows(actual.collect(), expected)


def test_template_shared_by_all_items_is_not_contamination(spark):
    template = generate_text(0, 60)
    items = [(n, f"{template} {generate_text(n, 8)}") for n in range(1, 40)]
    docs = documents(
        spark, [(1, f"{template} {generate_text(99, 8)}"), (2, items[6][1])]
    )
    assert passages(docs, benchmark(spark, items)).select(
        "doc_id", "item_id"
    ).collect() == [(2, 7)]


def test_handles_edge_case_rows(spark):
    item_text = generate_text(1, 30, "south")
    other_text = generate_text(2, 20)
    items = benchmark(
        spark,
        [
            (1, item_text),
            (1, item_text),
            (None, other_text),
            (2, None),
            (3, ""),
            (4, "too few words"),
        ],
    )
    cases = [
        *(
            ((n, text), (0, 0.0))
            for n, text in enumerate([None, "", "too few words", generate_text(3, 500)])
        ),
        *[((10, item_text.upper().replace(" ", ",\n")), (1, 1.0))] * 2,
        ((11, item_text.rsplit(" ", 2)[0]), (1, 2 * 24 / (24 + 26))),
        (
            (12, f"{other_text} {generate_text(4, 200_000)} {item_text} {item_text}"),
            (2, 1.0),
        ),
        ((None, other_text), (1, 1.0)),
        ((None, "clean"), (0, 0.0)),
    ]
    actual = detect_contamination(
        documents(spark, [row for row, _ in cases]), items
    ).drop("passages")
    assert_same_rows(
        actual.collect(),
        [
            (n, count > 0, count, max_similarity)
            for (n, _), (count, max_similarity) in cases
        ],
    )


def test_handles_empty_tables(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        detect_contamination(documents(spark, []), benchmark(spark, rows)).collect()
        == []
    )
    assert detect_contamination(
        documents(spark, rows), benchmark(spark, [])
    ).collect() == [(1, False, 0, 0.0, [])]


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, read_sample_rows(sample_dir, "benchmark")))
    docs = {
        doc["doc_id"]: normalize_text(doc)
        for doc in read_sample_rows(sample_dir, "documents")
    }
    actual = queries.benchmark_leaks(spark, sample_dir).collect()
    expected_ids = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    assert (
        len(actual) == len(docs)
        and expected_ids
        and {row.doc_id for row in actual if row.contaminated} == expected_ids
    )
