"""Tests for the tokenization, batching, graph and sampling utilities shared by the operators."""

from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fillgauge.llm.batches import chunks, runs
from fillgauge.llm.graph import find_connected_components
from fillgauge.llm.sampling import sample_by_hash
from fillgauge.llm.words import tokenize_normalized, tokenize_words

texts = st.lists(st.none() | st.text("aAé\0 \n\x1c", max_size=40), max_size=6)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(texts, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    hashed, hash_shingle_pairs = (
        tokenize_words(pa.array(["sliced off", *texts], pa.string())[1:]).shingles(
            width
        ),
        set(),
    )
    for text, (start, end) in zip(texts, pairwise(hashed.bounds), strict=True):
        words = (text or "").encode().lower().split()
        shingles = [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        hash_shingle_pairs |= set(
            zip(hashed.hashes[start:end].tolist(), shingles, strict=True)
        )
    assert (
        len(hash_shingle_pairs)
        == len(dict(hash_shingle_pairs))
        == len({shingle for _, shingle in hash_shingle_pairs})
    )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(texts)
def test_counts_term_frequencies_per_text(texts):
    words = tokenize_words(pa.array(texts, pa.string()))
    distinct, counts = words.counted()
    for (start, end), (term_start, term_end) in zip(
        pairwise(words.bounds), pairwise(distinct.bounds), strict=True
    ):
        assert dict(
            zip(distinct.hashes[term_start:term_end], counts[term_start:term_end])
        ) == Counter(words.hashes[start:end])


def test_long_word_hash_depends_on_every_byte():
    words = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(tokenize_words(pa.array(words)).hashes.tolist())) == 100


def test_tokenize_normalized_ignores_unicode_case_and_punctuation():
    actual, expected = (
        tokenize_normalized(pa.array([text])).hashes.tolist()
        for text in ("«ÉTÉ»—it’s, Да!", "été it's да")
    )
    assert actual == expected and len(actual) == 4


def test_chunks_preserve_all_texts_in_order():
    texts = pa.array(["a" * 7, None, "", "b" * 50, "c", "d" * 9, "e"])
    text_chunks = list(chunks(texts, 10))
    assert (
        list(map(len, text_chunks)) == [4, 2, 1]
        and pa.concat_arrays(text_chunks) == texts
    )


def test_runs_of_equal_keys_merge_across_batches():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    assert [run["k"].to_pylist() for run in runs(iter(batches), ["k"])] == [
        [1],
        [2, 2, 2],
        [3],
    ]


def test_finds_connected_components_of_path_and_star_graphs_across_tasks(spark):
    sorted_path = list(range(-150, 0))
    shuffled_path = Random(1).sample(range(1_000, 1_150), 150)
    star_edges = [(leaf, 900) for leaf in range(500, 600)]
    edges_df = spark.createDataFrame(
        [*pairwise(sorted_path), *pairwise(shuffled_path), *star_edges, (7, 7)],
        "a long, b long",
    )
    expected = (
        dict.fromkeys(sorted_path, -150)
        | dict.fromkeys(shuffled_path, 1_000)
        | dict.fromkeys([*range(500, 600), 900], 500)
    )
    assert dict(
        find_connected_components(edges_df, links_per_task=60).collect()
    ) == expected | {7: 7}


def test_sample_by_hash_returns_lowest_hashes_or_entire_small_table(spark):
    large_df = spark.range(100_000)
    assert sample_by_hash(large_df, 30, "id").collect() == large_df.orderBy(
        F.xxhash64("id")
    ).take(30)
    assert sample_by_hash(spark.range(20), 30, "id").count() == 20
