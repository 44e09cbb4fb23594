"""Score documents with an n-gram language model whose counts are broadcast in a log-frequency Bloom filter.

A text's *tokens* are its words, with A-Z lowercased, followed by an end token that also serves as the context of the
first word. An n-gram's *key* is a 61-bit hash followed by its length.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.llm import frequency_filter
from fillgauge.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    find_key_indices,
    mix64,
    concat_ranges,
    segment_sums,
)
from fillgauge.llm.batches import chunks, map_text_chunks
from fillgauge.llm.frequency_filter import (
    BITS_PER_ENTRY,
    LEVEL_COUNTS,
    MAX_LEVEL,
    FrequencyFilter,
    count_to_level,
)
from fillgauge.llm.words import tokenize_words
from fillgauge.scratch import materialize

Numbers = np.ndarray | Column

_MAX_ORDER = 7
_END_TOKEN = np.uint64(0)
# Sentinel for n-grams that would start before the beginning of the text.
_NO_KEY = 0
_KEYS_PER_BATCH = 3_000_000


def _keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a key matrix with one column per token, and the text boundary offsets.

    Rows hold the n-grams of length 1 to ``order`` ending at the token, then the contexts of all but the unigram.
    """
    words = tokenize_words(texts)
    token_hashes = np.insert(words.hashes, words.bounds, _END_TOKEN)
    positions = concat_ranges(np.zeros(len(texts), np.int64), words.sizes + 1)
    ngrams = []
    contexts = []
    hashes = np.zeros(len(token_hashes), np.uint64)
    for length in range(1, order + 1):
        hashes = mix64(np.roll(hashes, 1) * GOLDEN_GAMMA + token_hashes)
        keys = (hashes.view(np.int64) & ~_MAX_ORDER) | length
        ngrams.append(np.where(positions + 2 >= length, keys[1:], _NO_KEY))
        contexts.append(np.where(positions + 1 >= length, keys[:-1], _NO_KEY))
    return np.stack(ngrams + contexts[:-1]), words.bounds + np.arange(len(texts) + 1)


def _is_unigram() -> Column:
    return F.col("key").bitwiseAND(_MAX_ORDER) == 1


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of every n-gram ``key`` of up to ``order`` tokens, sorted by key within partitions.

    Tasks pre-aggregate millions of keys at a time and shuffle one array per key range. This halves the shuffle size
    and prevents skew from frequent words.
    """
    range_bits = (
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 4
    )

    def aggregate_by_range(keys: np.ndarray) -> pa.RecordBatch:
        keys, counts = np.unique(keys, return_counts=True)
        range_starts = np.arange(-(2 ** (range_bits - 1)), 2 ** (range_bits - 1)) << (
            64 - range_bits
        )
        sizes = np.diff(keys.searchsorted(range_starts), append=len(keys))
        columns = {
            "range": range_starts,
            "key": to_list_array(keys, sizes),
            "count": to_list_array(counts.astype(np.int32), sizes),
        }
        return pa.record_batch(columns)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_buffer: list[np.ndarray] = []
        for texts in (chunk for batch in batches for chunk in chunks(batch["text"])):
            key_buffer.append(_keys(texts, order)[0][:order].flatten())
            if sum(map(len, key_buffer)) >= _KEYS_PER_BATCH:
                yield aggregate_by_range(np.concatenate(key_buffer))
                key_buffer = []
        if key_buffer:
            yield aggregate_by_range(np.concatenate(key_buffer))

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "range long, key array<long>, count array<int>"
    )
    exploded = partial_counts.repartition("range").select(
        "range", F.inline(F.arrays_zip("key", "count"))
    )
    totals = (
        exploded.where(F.col("key") != _NO_KEY)
        .groupBy("range", "key")
        .agg(F.sum("count").alias("count"))
    )
    return totals.drop("range").sortWithinPartitions("key")


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to smoothed probabilities, for both NumPy arrays and Spark columns.

    Unigrams use additive smoothing with a pseudocount of 0.5. Each higher order uses the next lower order as a
    Dirichlet prior equivalent to ``prior_weight`` observations of its context (MacKay and Peto 1995).
    """

    order: int
    n_tokens: int
    n_distinct: int
    prior_weight: float

    def unigram(self, count: Numbers) -> Numbers:
        return (count + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1))

    def ngram(
        self, counts: Sequence[Numbers], min_fn: Callable[[Numbers, Numbers], Numbers]
    ) -> Numbers:
        """Return a token's probability from the counts of its keys.

        Each n-gram count is capped at the counts of its context and suffix, which corrects most Bloom filter errors.
        """
        count = counts[0]
        probability = self.unigram(counts[0])
        for ngram_count, context_count in zip(
            counts[1 : self.order], counts[self.order :]
        ):
            count = min_fn(ngram_count, min_fn(count, context_count))
            probability = (count + self.prior_weight * probability) / (
                context_count + self.prior_weight
            )
        return probability


@dataclass(frozen=True)
class BroadcastLookups:
    """Broadcast lookups: a Bloom filter for counts >= ``filter_floor`` and exact unigram counts >= ``exact_floor``."""

    smoothing: Smoothing
    frequencies: FrequencyFilter
    filter_floor: int
    exact_unigrams: Broadcast
    exact_floor: int

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's partial scores from the broadcast counts, along with lists of unresolved tokens."""
        keys, bounds = _keys(texts, self.smoothing.order)
        unigram_fields = self._by_unigrams(keys[0], bounds)
        ngram_fields = self._by_filter(keys, bounds)
        return to_struct_array(
            n_tokens=np.diff(bounds), **unigram_fields, **ngram_fields
        )

    def _by_unigrams(self, keys: np.ndarray, bounds: np.ndarray) -> dict:
        known_keys, known_counts = self.exact_unigrams.value
        codes, unique_keys = pd.factorize(keys, sort=True)
        indices = find_key_indices(known_keys, unique_keys)[codes]
        counts = np.zeros(len(keys))
        counts[indices >= 0] = known_counts[indices[indices >= 0]]
        unresolved = (indices < 0) & (self.exact_floor > 1)
        return {
            "n_known": segment_sums((indices >= 0).astype(np.int64), bounds),
            "base_score": segment_sums(
                np.log10(self.smoothing.unigram(counts)) * ~unresolved, bounds
            ),
            "rare_words": to_list_array(
                keys[unresolved], segment_sums(unresolved, bounds)
            ),
        }

    def _by_filter(self, keys: np.ndarray, bounds: np.ndarray) -> dict:
        codes, unique_keys = pd.factorize(keys.ravel())
        levels = self.frequencies.levels(unique_keys) * (unique_keys != _NO_KEY)
        counts = LEVEL_COUNTS.clip(max=self.smoothing.n_tokens)[levels][codes].reshape(
            keys.shape
        )
        unresolved = ((counts == 0) & (keys != _NO_KEY)).any(axis=0) & (
            self.filter_floor > 1
        )
        sizes = np.full(unresolved.sum(), len(keys))
        rare_keys, rare_counts = (
            to_list_array(values.T[unresolved].ravel(), sizes)
            for values in (keys, counts)
        )
        return {
            "score": segment_sums(
                np.log10(self.smoothing.ngram(counts, np.minimum)) * ~unresolved, bounds
            ),
            "rare_tokens": to_list_array(
                to_struct_array(keys=rare_keys, counts=rare_counts),
                segment_sums(unresolved, bounds),
            ),
        }


_PARTIAL_SCORES_SCHEMA = """n_tokens long, n_known long, base_score double, rare_words array<long>,
    score double, rare_tokens array<struct<keys: array<long>, counts: array<double>>>"""


@dataclass(frozen=True)
class NgramModel:
    counts: DataFrame
    lookups: BroadcastLookups


def _min_level_within_budget(sizes: np.ndarray, budget: float) -> int:
    """Return the lowest level for which the total of ``sizes`` at that level and above fits within ``budget``."""
    return next(
        level for level in range(1, len(sizes) + 1) if sizes[level:].sum() <= budget
    )


def train(
    docs: DataFrame,
    order: int = 2,
    prior_weight: float = 1_000.0,
    max_filter_bytes: int = 2**27,
    max_exact_unigrams: int = 2**20,
) -> NgramModel:
    """Train a model on all n-grams of up to ``order`` tokens in each full ``text``. Null text is treated as empty.

    The Bloom filter and exact unigram counts are broadcast, so both are size-limited and hold the most frequent keys
    that fit. No counts are dropped: ``score`` looks up the remaining keys with joins.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"An n-gram has 1 to {_MAX_ORDER} tokens, not {order}.")
    counts = materialize(count_ngrams(docs, order))
    n_keys, n_unigrams, n_tokens = np.zeros((3, MAX_LEVEL + 1), np.int64)
    agg_exprs = (
        F.count("*"),
        F.count_if(_is_unigram()),
        F.sum(F.col("count") * _is_unigram().cast("long")),
    )
    for level, *sizes in (
        counts.groupBy(count_to_level("count")).agg(*agg_exprs).collect()
    ):
        n_keys[level], n_unigrams[level], n_tokens[level] = sizes

    n_entries = n_keys * np.arange(MAX_LEVEL + 1)
    filter_level = _min_level_within_budget(
        n_entries, 8 * max_filter_bytes / BITS_PER_ENTRY
    )
    filter_floor = 2 ** (filter_level - 1)
    exact_floor = 2 ** (_min_level_within_budget(n_unigrams, max_exact_unigrams) - 1)
    exact_counts = (
        counts.where(_is_unigram() & (F.col("count") >= exact_floor))
        .toArrow()
        .sort_by("key")
    )
    bloom_filter = frequency_filter.build_frequency_filter(
        counts.where(F.col("count") >= filter_floor),
        int(n_entries[filter_level:].sum()),
    )

    smoothing = Smoothing(
        order, int(n_tokens.sum()), int(n_unigrams.sum()), prior_weight
    )
    unigrams = docs.sparkSession.sparkContext.broadcast(
        (exact_counts["key"].to_numpy(), exact_counts["count"].to_numpy())
    )
    return NgramModel(
        counts,
        BroadcastLookups(smoothing, bloom_filter, filter_floor, unigrams, exact_floor),
    )


def _score_rare_words(partial_scores: DataFrame, model: NgramModel) -> DataFrame:
    rare_counts = model.counts.where(
        _is_unigram() & (F.col("count") < model.lookups.exact_floor)
    )
    words = partial_scores.select("row", F.explode("rare_words").alias("key")).join(
        rare_counts, "key", "left"
    )
    log_probability = F.log10(model.lookups.smoothing.unigram(F.zeroifnull("count")))
    return words.groupBy("row").agg(
        F.count("count").alias("more_known"), F.sum(log_probability).alias("more_base")
    )


def _score_rare_tokens(partial_scores: DataFrame, model: NgramModel) -> DataFrame:
    smoothing = model.lookups.smoothing
    quantised = F.lit(LEVEL_COUNTS.clip(max=smoothing.n_tokens).tolist())[
        count_to_level("count")
    ]
    rare_counts = model.counts.where(
        F.col("count") < model.lookups.filter_floor
    ).select("key", quantised)
    tokens = partial_scores.select("row", F.inline("rare_tokens"))
    counts = []
    for slot in range(2 * smoothing.order - 1):
        tokens = tokens.withColumn("key", F.col("keys")[slot]).join(
            rare_counts.toDF("key", f"rare_{slot}"), "key", "left"
        )
        counts.append(F.coalesce(f"rare_{slot}", F.col("counts")[slot]))
    return tokens.groupBy("row").agg(
        F.sum(F.log10(smoothing.ngram(counts, F.least))).alias("more_score")
    )


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Compute the log10 probability of each row's full ``text``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (from
    exact unigram counts), ``score`` (from the n-gram model) and the n-gram model's per-token ``perplexity``.

    Null or empty text is scored as a single end token. Rows are processed independently, so null and duplicate ids pass
    through. Other columns are ignored, and empty input returns no rows. A model trained on no documents scores every
    text as 0.
    """
    scores = map_text_chunks("text", model.lookups.score, _PARTIAL_SCORES_SCHEMA)
    indexed = docs.select("doc_id", scores.alias("scores")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_scores = materialize(indexed.select("row", "doc_id", "scores.*"))
    all_scores = partial_scores.join(
        _score_rare_words(partial_scores, model), "row", "left"
    )
    all_scores = all_scores.join(
        _score_rare_tokens(partial_scores, model), "row", "left"
    )
    total_score = F.col("score") + F.zeroifnull("more_score")
    return all_scores.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
        F.lit(model.lookups.smoothing.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.zeroifnull("more_base")).alias("base_score"),
        total_score.alias("score"),
        F.pow(10.0, -total_score / F.col("n_tokens")).alias("perplexity"),
    )
