"""Detect benchmark contamination in documents using SimHash over sliding windows of each item's length.

A window's fingerprint is looked up in an index of same-length items, and each candidate within the Hamming radius is
verified by the exact similarity of the weighted shingles. Windows are pruned only when an upper bound proves that no
item can reach the threshold.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fillgauge.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    find_key_indices,
    concat_ranges,
    segment_sums,
)
from fillgauge.llm.batches import map_text_chunks
from fillgauge.llm.simhash import HammingIndex, compute_fingerprints
from fillgauge.llm.words import Terms, tokenize_normalized
from fillgauge.scratch import materialize

FULL_WEIGHT = 16

_WINDOW_BATCH_SIZE = 512
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "first_word": pa.int64(),
            "n_words": pa.int64(),
            "similarity": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching document windows to benchmark items.

    A window matches an item if the weighted Dice similarity of their ``width``-word shingles (twice the shared weight
    divided by the combined weight) reaches ``threshold``. It is computed only if their fingerprints, which are split
    into ``blocks`` for indexing, differ in at most ``radius`` of 64 bits. The Hamming distance is 0 for a verbatim
    passage and averages 13 at the default threshold.
    """

    threshold: float = 0.8
    width: int = 5
    radius: int = 23
    blocks: int = 6


def _shingles(texts: pa.Array, width: int) -> Terms:
    """Return the shingles of each text in order. Texts shorter than ``width`` words have none."""
    words = tokenize_normalized(texts)
    shingles = words.shingles(width)
    counts = (words.sizes - width + 1).clip(min=0)
    return Terms(
        shingles.hashes[np.repeat(counts > 0, shingles.sizes)], sizes_to_bounds(counts)
    )


@dataclass(frozen=True)
class ShingleWeights:
    """Weight lookup in which shingles shared by several items, such as template text, get less than ``FULL_WEIGHT``."""

    shared: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, items: DataFrame, width: int, max_shingles: int = 2**20
    ) -> "ShingleWeights":
        """Compute weights over all items. To bound the size, only the ``max_shingles`` most frequent are discounted."""

        def distinct_shingles(texts: pa.Array) -> pa.Array:
            shingles, _ = _shingles(texts, width).counted()
            return to_list_array(shingles.hashes.view(np.int64), shingles.sizes)

        shingled = (
            items.select("text")
            .distinct()
            .select(
                map_text_chunks("text", distinct_shingles, "array<long>").alias(
                    "shingles"
                )
            )
        )
        counts = (
            shingled.select(F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .count()
        )
        frequent = (
            counts.where(F.col("count") > 1)
            .orderBy(F.desc("count"), "shingle")
            .limit(max_shingles)
            .toArrow()
        )
        shared = frequent["shingle"].to_numpy().view(np.uint64)
        doc_freq = frequent["count"].to_numpy()
        return cls(
            np.sort(shared),
            np.ceil(FULL_WEIGHT / (1 + np.log2(doc_freq[np.argsort(shared)]))).astype(
                np.int64
            ),
        )

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        indices = find_key_indices(self.shared, shingles)
        weights = np.full(len(shingles), FULL_WEIGHT)
        weights[indices >= 0] = self.weights[indices[indices >= 0]]
        return weights


class _SameLengthItems:
    """Benchmark items with the same shingle count, and therefore the same window size."""

    def __init__(
        self,
        ids: list,
        shingles: np.ndarray,
        weight_fn: ShingleWeights,
        overlap: OverlapConfig,
    ) -> None:
        self.ids = ids
        self.shingles = shingles
        self.overlap = overlap
        self.vocabulary = np.unique(shingles)
        weights = weight_fn(shingles.ravel())
        bounds = np.arange(len(ids) + 1) * shingles.shape[1]
        self.totals = segment_sums(weights, bounds)
        fingerprints = compute_fingerprints(
            shingles.ravel(), weights, bounds[:-1], bounds[1:]
        )
        self.index = HammingIndex(fingerprints, overlap.radius, overlap.blocks)

    def matches(self, shingles: np.ndarray, weights: np.ndarray) -> list[dict]:
        """Return the document's most similar window for each matching item. Ties go to the earliest window."""
        window_size = min(self.shingles.shape[1], len(shingles))
        best: dict[int, tuple[float, int]] = {}
        for start, item in self._candidates(shingles, weights, window_size):
            if item not in best or best[item] < (1.0, -start):
                window = slice(start, start + window_size)
                candidate = (
                    self._similarity(shingles[window], weights[window], item),
                    -start,
                )
                best[item] = max(candidate, best.get(item, candidate))
        n_words = window_size + self.overlap.width - 1
        return [
            {
                "item_id": self.ids[item],
                "first_word": -negated_start,
                "n_words": n_words,
                "similarity": similarity,
            }
            for item, (similarity, negated_start) in best.items()
            if similarity >= self.overlap.threshold
        ]

    def _candidates(
        self, shingles: np.ndarray, weights: np.ndarray, size: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the (window start, item index) pairs whose fingerprints are within the Hamming radius."""
        in_vocab = sizes_to_bounds(
            weights * (find_key_indices(self.vocabulary, shingles) >= 0)
        )
        total = sizes_to_bounds(weights)
        in_vocab = in_vocab[size:] - in_vocab[:-size]
        total = total[size:] - total[:-size]
        # Upper bound on similarity: at best, an item consists of exactly the window's in-vocabulary shingles.
        candidates = np.flatnonzero(
            2 * in_vocab / (in_vocab + total) >= self.overlap.threshold
        )
        for starts in filter(
            len,
            np.split(
                candidates,
                np.flatnonzero(np.diff(candidates // _WINDOW_BATCH_SIZE)) + 1,
            ),
        ):
            span = slice(starts[0], starts[-1] + size)
            offsets = starts - starts[0]
            window_idx, item_idx = self.index.search(
                compute_fingerprints(
                    shingles[span], weights[span], offsets, offsets + size
                )
            )
            yield from zip(starts[window_idx].tolist(), item_idx.tolist())

    def _similarity(
        self, shingles: np.ndarray, weights: np.ndarray, item: int
    ) -> float:
        weight_by_shingle = dict(zip(shingles.tolist(), weights.tolist()))
        shared = Counter(shingles.tolist()) & Counter(self.shingles[item].tolist())
        shared_weight = sum(
            weight_by_shingle[shingle] * count for shingle, count in shared.items()
        )
        return float(2 * shared_weight / (weights.sum() + self.totals[item]))


class ItemIndex:
    """Search index over a shard of benchmark items."""

    def __init__(
        self, items: pa.Table, weight_fn: ShingleWeights, overlap: OverlapConfig
    ) -> None:
        self._weigh = weight_fn
        self._width = overlap.width
        self._groups = []
        shingles = _shingles(items["text"].combine_chunks(), overlap.width)
        for size in np.unique(shingles.sizes[shingles.sizes > 0]):
            item_idx = np.flatnonzero(shingles.sizes == size)
            hashes = shingles.hashes[shingles.bounds[item_idx, None] + np.arange(size)]
            self._groups.append(
                _SameLengthItems(
                    items["item_id"].take(item_idx).to_pylist(),
                    hashes,
                    weight_fn,
                    overlap,
                )
            )

        vocabularies = [group.vocabulary for group in self._groups]
        all_hashes = np.concatenate([np.zeros(0, np.uint64), *vocabularies])
        unique_hashes, self._n_holders = np.unique(all_hashes, return_counts=True)
        self._known, self._first_holder = pd.Index(unique_hashes), sizes_to_bounds(
            self._n_holders
        )
        self._holders = np.repeat(
            np.arange(len(vocabularies)), list(map(len, vocabularies))
        )[np.argsort(all_hashes)]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        shingles = _shingles(texts, self._width)
        vocab_idx = self._known.get_indexer(shingles.hashes)
        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        for text_idx in np.flatnonzero(segment_sums(vocab_idx >= 0, shingles.bounds)):
            span = slice(*shingles.bounds[text_idx : text_idx + 2])
            text_shingles = shingles.hashes[span]
            hits = np.unique(vocab_idx[span][vocab_idx[span] >= 0])
            weights = self._weigh(text_shingles)
            for group_idx in np.unique(
                self._holders[
                    concat_ranges(self._first_holder[hits], self._n_holders[hits])
                ]
            ):
                matches[text_idx] += self._groups[group_idx].matches(
                    text_shingles, weights
                )
        return pa.array(matches, _MATCHES_TYPE)


def passages(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    bytes_per_pass: int = 2**25,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in the document's ``text``.

    The columns are ``doc_id``, ``text_hash`` (``xxhash64`` of the document text), ``item_id``, ``first_word``,
    ``n_words`` and ``similarity``. Matching ignores case and punctuation. Documents are never shuffled: the items are
    shipped to the executors in shards of about ``bytes_per_pass`` of text, with one pass over the documents per shard.

    Documents and items that are null or shorter than one shingle never match. A document shorter than an item is
    treated as a single window, and long documents are not truncated. Null ids pass through, duplicate items count once,
    and duplicate documents produce duplicate rows. Other columns are ignored, and empty input returns no rows.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where(F.col("text") != "")
        .distinct()
    )
    items = materialize(items)
    weight_fn = ShingleWeights.of(items, overlap.width)
    n_shards = max(
        1,
        ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / bytes_per_pass
        ),
    )

    def search_shard(shard_id: int) -> DataFrame:
        shard = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        )
        index = ItemIndex(shard.toArrow(), weight_fn, overlap)
        matches = map_text_chunks(
            "text", index.search, from_arrow_type(_MATCHES_TYPE).simpleString()
        )
        doc_matches = docs.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), matches.alias("matches")
        )
        return materialize(
            doc_matches.select("doc_id", "text_hash", F.inline("matches"))
        )

    return reduce(DataFrame.union, map(search_shard, range(n_shards)))


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Aggregate the matching ``passages`` for every row of ``docs``.

    Returns ``doc_id``, ``contaminated``, ``n_items``, the highest ``similarity`` (0 if clean) and the ``passages``.
    """
    passage = F.struct("first_word", "n_words", "item_id", "similarity")
    passages_by_doc = (
        passages(docs, benchmark, overlap)
        .groupBy(F.struct("doc_id", "text_hash").alias("document"))
        .agg(F.array_sort(F.collect_set(passage)).alias("passages"))
    )
    doc_keys = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")
    )
    passages_or_empty = F.coalesce("passages", F.array())
    return doc_keys.join(passages_by_doc, "document", "left").select(
        "document.doc_id",
        (F.size(passages_or_empty) > 0).alias("contaminated"),
        F.size(passages_or_empty).alias("n_items"),
        F.zeroifnull(F.array_max("passages.similarity")).alias("similarity"),
        passages_or_empty.alias("passages"),
    )
