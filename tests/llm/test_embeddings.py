import numpy as np
import pytest
from pyspark.sql import functions as F

from fillgauge.llm import embeddings, queries
from fillgauge.llm.embeddings import Quantised, find_near_duplicates
from tests.llm.corpus import (
    assert_matches_sql,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def cosine_similarities(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dimensions", [1, 2, 64, 2_000])
def test_cosine_upper_bound_is_valid_and_tight(dimensions):
    rng = np.random.default_rng(0)
    matrix = np.vstack(
        [rng.normal(size=(100, dimensions)), rng.standard_cauchy((100, dimensions))]
    )
    quantised = Quantised.of(matrix)
    slack = quantised.highest_cosines(quantised) - cosine_similarities(matrix)
    assert (
        quantised.codes.dtype == np.int8
        and slack.min() >= 0
        and slack[:100, :100].max() < 0.04
    )


@pytest.mark.parametrize("threshold", [-1, -0.2, 0.5, 0.98, 1])
@pytest.mark.parametrize("dimensions", [1, 3, 64, 2_000])
def test_row_level_bound_retains_all_candidate_pairs(dimensions, threshold):
    matrix = np.random.default_rng(2).standard_cauchy((150, dimensions))
    left = Quantised.of(matrix[:100])
    right = Quantised.of(matrix[80:])
    assert np.array_equal(
        left.may_reach(right, threshold),
        np.nonzero(left.highest_cosines(right) >= threshold),
    )


@pytest.mark.parametrize(
    ("low", "high"), [((0, 1_500),) * 2, ((0, 700), (700, 1_500)), ((0, 0), (0, 9))]
)
def test_large_tile_emits_each_edge_once(low, high):
    matrix, low, high = (
        np.random.default_rng(3).normal(size=(1_500, 4)),
        np.arange(*low),
        np.arange(*high),
    )
    actual = [
        tuple(pair)
        for pairs in embeddings._links(matrix, low, high, 0.98)
        for pair in pairs.T
    ]
    all_edges = zip(*np.nonzero(np.triu(cosine_similarities(matrix) >= 0.98, 1)))
    assert sorted(actual) == [(a, b) for a, b in all_edges if a in low and b in high]


def test_blocks_grow_to_max_size_before_shuffle_replication_increases(spark):
    groups = spark.createDataFrame(
        [(1, 64), (5_000, 64), (200_000, 64), (2**20, 64), (2**20, 4_096)],
        "n long, d int",
    )
    counts = groups.select(
        embeddings.block_count(F.col("n"), F.col("d"), 2_048, 2**21)
    ).collect()
    assert [count for (count,) in counts] == [1, 3, 8, 32, 512]


def test_edges_near_threshold_match_brute_force_across_tiles(spark, many_partitions):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4, 8))[rng.integers(4, size=240)] + rng.normal(
        scale=0.25, size=(240, 8)
    )
    matrix[160:] = matrix[3]
    labels = (rng.random(240) < 0.2).astype(int)
    adjacency = (
        (cosine_similarities(matrix) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(240, dtype=bool)
    )
    component_ids = brute_force_components(range(240), lambda a, b: adjacency[a, b])
    assert (np.abs(cosine_similarities(matrix) - 0.98) < 0.002).sum() > 50

    df = make_embeddings_df(spark, zip(range(240), matrix.tolist(), labels.tolist()))
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(240)
    ]
    assert_same_rows(
        find_near_duplicates(df, 0.98, ["label"], block_rows=25).collect(), expected
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(2 * invalid_vectors)]
    singletons += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    duplicates = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    expected = [(n, 0, n, True) for n, *_ in singletons] + [
        (n, 3, 30, n == 30) for n, *_ in duplicates
    ]
    assert_same_rows(
        find_near_duplicates(
            make_embeddings_df(spark, singletons + duplicates), within=["label"]
        ).collect(),
        expected,
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_embeddings_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.embedding_duplicates(spark, sample_dir),
        "embedding_duplicates",
        sample_dir,
    )
