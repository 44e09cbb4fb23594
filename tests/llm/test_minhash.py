import numpy as np
import pytest

from fillgauge.llm import minhash, queries
from fillgauge.llm.arrays import mix64
from fillgauge.llm.minhash import MinHashConfig, min_max_signatures, near_duplicates
from fillgauge.llm.words import Terms
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    apply_random_edits,
    generate_text,
    brute_force_components,
)
from tests.support import assert_same_rows


def brute_force_deduplicate(rows, threshold_pct):
    words = {doc_id: text.split() for doc_id, text in rows}
    shingles = {
        doc_id: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for doc_id, w in words.items()
    }
    component_ids = brute_force_components(
        shingles,
        lambda a, b: 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b]),
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


@pytest.fixture(scope="module")
def tangled():
    """Build a corpus with a near-threshold cluster, a long overlap chain, exact duplicates and partial overlaps."""
    base = generate_text(0, 130)
    long_text = generate_text(1, 600).split()
    passage = generate_text(2, 80)
    cluster = [apply_random_edits(base, seed, seed % 5) for seed in range(90)]
    chain = [
        " ".join(long_text[start : start + 130 + start % 7])
        for start in range(0, 400, 8)
    ]
    partial_overlaps = [
        f"{passage} {generate_text(seed, 30)}" for seed in range(10, 50)
    ]
    return list(
        enumerate(
            np.random.default_rng(0)
            .permutation(cluster + chain + partial_overlaps)
            .tolist(),
            -20,
        )
    )


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    elements = mix64(np.arange(12, dtype=np.uint64))
    signatures = min_max_signatures(
        Terms(np.concatenate([elements[:9], elements[3:]]), np.array([0, 9, 18])), 4_000
    )
    min_matches, max_matches = (signatures[:, 0] == signatures[:, 1]).reshape(2, -1)
    assert [min_matches.mean(), max_matches.mean()] == pytest.approx(
        [0.5, 0.5], abs=0.03
    )
    assert np.corrcoef(min_matches, max_matches)[0, 1] < 0


def test_clusters_match_brute_force_when_buckets_span_many_blocks(
    spark, many_partitions, tangled
):
    result_df = near_duplicates(
        documents(spark, tangled), MinHashConfig(0.85), block_rows=8
    )
    assert_same_rows(result_df.collect(), brute_force_deduplicate(tangled, 85))


def test_second_pass_finds_all_pairs_missed_by_sampling(spark, monkeypatch, tangled):
    monkeypatch.setattr(
        minhash,
        "_sampled_pairs",
        lambda *_: spark.createDataFrame([], "a long, b long"),
    )
    assert_same_rows(
        near_duplicates(documents(spark, tangled), block_rows=8).collect(),
        brute_force_deduplicate(tangled, 80),
    )


def test_candidate_pair_count_is_linear_in_cluster_size(spark, monkeypatch):
    original_confirmed = minhash._confirmed
    pair_counts = []
    base = generate_text(0, 300)

    def spy_confirmed(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(minhash, "_confirmed", spy_confirmed)
    result_df = near_duplicates(
        documents(spark, [(n, apply_random_edits(base, n, 1)) for n in range(600)]),
        block_rows=32,
    )
    assert {row.component_id for row in result_df.collect()} == {0} and sum(
        pair_counts
    ) <= 2 * 600


def test_skips_comparing_texts_that_only_share_a_template(spark, monkeypatch):
    original_propose = minhash._propose
    tiled_doc_counts = []
    template = generate_text(0, 164)

    def spy_propose(tiles, *args):
        tiled_doc_counts.append(
            tiles.filter("size > 20").select("doc_id").distinct().count()
        )
        return original_propose(tiles, *args)

    monkeypatch.setattr(
        minhash,
        "_sampled_pairs",
        lambda *_: spark.createDataFrame([], "a long, b long"),
    )
    monkeypatch.setattr(minhash, "_propose", spy_propose)
    # The template alone has 160 shingles, so adding 40 unique words puts a text exactly at the Jaccard threshold.
    suffix_lengths = [0, 40, *[41] * 300]
    rows = [
        (n, " ".join([template, *(f"own{n}x{k}" for k in range(count))]))
        for n, count in enumerate(suffix_lengths)
    ]
    actual = near_duplicates(documents(spark, rows), block_rows=8).collect()
    assert_same_rows(actual, brute_force_deduplicate(rows, 80))
    assert [row.doc_id for row in actual if not row.kept] == [
        1
    ] and tiled_doc_counts == [2]


def test_handles_edge_case_documents(spark):
    words = [f"w{n}" for n in range(100_000)]
    cases = [
        *(((n, text), (0, n)) for n, text in enumerate([None, None, "", "", " \t\n"])),
        ((None, "a b"), (1, None)),
        ((11, "A\x0bB"), (1, 10)),
        *[((10, "a b"), (1, 10))] * 2,
        ((12, "a b c"), (1, 12)),
        ((13, "É"), (1, 13)),
        ((14, "é"), (1, 14)),
        ((20, " ".join(words[:24])), (20, 20)),
        *[((21, " ".join(words[:21])), (17, 20))] * 2,
        ((22, " ".join(words[4:24])), (16, 22)),
        ((30, " ".join(words)), (99_996, 30)),
        ((31, " ".join(words[10_000:])), (89_996, 30)),
        ((32, " ".join(words[:80_000])), (79_996, 32)),
    ]
    result_df = near_duplicates(
        documents(spark, [row for row, _ in cases]), MinHashConfig(0.85)
    )
    assert_same_rows(
        result_df.collect(),
        [(n, size, component, n == component) for (n, _), (size, component) in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.text_duplicates(spark, sample_dir), "text_duplicates", sample_dir
    )
