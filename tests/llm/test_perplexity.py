from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from fillgauge.llm import frequency_filter, perplexity, queries
from fillgauge.llm.frequency_filter import LEVEL_COUNTS
from tests.llm.corpus import documents, generate_text, read_sample_rows
from tests.support import assert_same_rows

END_TOKEN = "end"
TRAINING_DOCS = [(n, generate_text(n, n % 40)) for n in range(120)] + [
    (None, None),
    (7, "KARI É\x0cka"),
]
HELD_OUT_DOCS = [(200 + n, generate_text(200 + n, 1 + n % 3)) for n in range(60)] + [
    (None, ""),
    *[(300, "é unknown KA")] * 2,
]


def tokens(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def reference_scores(train_rows, rows, order=1, prior_weight=1.0):
    """Yield reference scores from exact n-gram counts, applying quantization but bypassing the frequency filter."""
    counts = Counter()
    for padded in ([END_TOKEN, *tokens(text)] for _, text in train_rows):
        for end in range(2, len(padded) + 1):
            counts.update(
                tuple(padded[end - length : end])
                for length in range(1, min(order, end) + 1)
            )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)
    smoothed_total = total + 0.5 * (len(unigram_counts) + 1)

    def get_quantized_count(ngram):
        return min(LEVEL_COUNTS[counts[tuple(ngram)].bit_length()], total)

    for doc_id, text in rows:
        padded, score = [END_TOKEN, *tokens(text)], 0.0
        for end in range(2, len(padded) + 1):
            prob = (get_quantized_count(padded[end - 1 : end]) + 0.5) / smoothed_total
            for ngram in (
                padded[end - length : end] for length in range(2, min(order, end) + 1)
            ):
                prob = (get_quantized_count(ngram) + prior_weight * prob) / (
                    get_quantized_count(ngram[:-1]) + prior_weight
                )
            score += log10(prob)
        token_counts = [counts[(token,)] for token in tokens(text)]
        base_score = sum(
            log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), total, base_score, score


def test_frequency_filter_never_underestimates_and_rarely_overestimates(spark):
    rng = np.random.default_rng(0)
    keys = rng.integers(-(2**63), 2**63, size=200_000)
    counts = rng.zipf(1.5, size=100_000)
    levels = np.array([count.bit_length() for count in counts.tolist()] + [0] * 100_000)
    counts_df = spark.createDataFrame(
        pa.table({"key": keys[:100_000], "count": counts})
    ).coalesce(2)
    errors = (
        frequency_filter.build_frequency_filter(counts_df, int(levels.sum())).levels(
            keys
        )
        - levels
    )
    assert (
        errors.min() == 0 and (errors > 0).mean() < 0.02 and (errors > 1).mean() < 0.001
    )


@pytest.mark.parametrize(
    ("order", "room"),
    [
        (1, {}),
        (3, {}),
        (3, {"max_filter_bytes": 600, "max_exact_unigrams": 40}),
        (2, {"max_filter_bytes": 0}),
    ],
    ids=["unigrams", "all broadcast", "rare counts joined", "all joined"],
)
def test_scores_match_reference_implementation(spark, order, room):
    model = perplexity.train(
        documents(spark, TRAINING_DOCS), order, prior_weight=5.0, **room
    )
    assert (model.lookups.filter_floor > 1) == bool(room)
    result_df = perplexity.score(
        documents(spark, HELD_OUT_DOCS + TRAINING_DOCS[-9:]), model
    ).drop("perplexity")
    assert_same_rows(
        result_df.collect(),
        reference_scores(TRAINING_DOCS, HELD_OUT_DOCS + TRAINING_DOCS[-9:], order, 5.0),
    )


def test_score_reflects_word_order_at_end_of_long_text(spark):
    model = perplexity.train(documents(spark, [(1, "a b c " * 400_000)]))
    texts = [(1, "a b c " * 400_000), (2, "a b c " * 399_999 + "b a c")]
    original, reordered = sorted(
        perplexity.score(documents(spark, texts), model).collect()
    )
    assert original.n_tokens == original.train_tokens == 1_200_001
    assert (
        original.base_score == pytest.approx(reordered.base_score)
        and original.score > reordered.score + 5
    )
    assert original.perplexity == pytest.approx(1, abs=0.01)


def test_handles_empty_training_and_scoring_inputs(spark):
    model = perplexity.train(documents(spark, []))
    assert perplexity.score(documents(spark, []), model).collect() == []
    assert perplexity.score(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0.0, 0.0, 1.0)
    ]


def test_query_computes_exact_unigram_baseline_and_outperforms_it_on_held_out_documents(
    spark, sample_dir
):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    train_rows = [doc for doc in docs if crc32(str(doc[0]).encode()) % 5 != 1]
    actual = queries.text_probabilities(spark, sample_dir).collect()
    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in actual],
        [row[:5] for row in reference_scores(train_rows, docs)],
    )
    assert {row.doc_id for row in actual if not row.held_out} == dict(train_rows).keys()
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
