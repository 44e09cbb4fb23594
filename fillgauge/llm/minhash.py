"""Detect near-duplicate documents with min-max hashing (Ji et al. 2013), verified against their full shingle sets.

Documents whose signatures match in a band share an LSH *bucket*. Only connected components are needed, so the pairs in
a bucket are not enumerated. The first pass verifies two sampled candidates per document, which connects most of even a
very large cluster. The second pass checks every pair that still spans two components (Sutton et al. 2018).
Texts that only share boilerplate inflate buckets without forming a cluster, so they are pruned before the second pass
based on their unique shingles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_bounds,
    mix64,
    segment_sums,
)
from fillgauge.llm.batches import map_text_chunks, runs
from fillgauge.llm.graph import find_connected_components, with_component
from fillgauge.llm.tiles import TILE_KEYS, block_range, replicate_to_tiles, sides
from fillgauge.llm.words import Terms, tokenize_words
from fillgauge.operators.narrowing import prefilter_by_keys
from fillgauge.scratch import materialize

Pairs = tuple[np.ndarray, np.ndarray]

_SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, buckets array<long>, parities binary"
)
_PARITY_BITS_PER_SHINGLE = 2
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MinHashConfig:
    """Two texts are near-duplicates if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    The number of bands, each with ``band_rows`` values, is chosen so that a pair at the threshold shares no band with
    probability at most ``miss_rate``. This false negative rate drops sharply for more similar pairs.
    """

    threshold: float = 0.8
    width: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and min(self.width, self.band_rows) > 0
        ):
            raise ValueError(
                f"Rates must lie strictly between 0 and 1, and sizes be positive: {self}"
            )

    @property
    def permutations(self) -> int:
        """Number of permutations: half the signature length, since each yields a minimum and a maximum."""
        n_bands = log(self.miss_rate) / log(1 - self.threshold**self.band_rows)
        return ceil(n_bands / 2) * self.band_rows

    def holds(self, first: str, second: str) -> bool:
        """Check the Jaccard threshold exactly, using unhashed shingles and rational arithmetic."""
        a = self._shingles(first)
        b = self._shingles(second)
        n_shared = len(a & b)
        return n_shared > 0 and Fraction(
            n_shared, len(a) + len(b) - n_shared
        ) >= Fraction(str(self.threshold))

    def _shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )


def min_max_signatures(shingles: Terms, permutations: int) -> np.ndarray:
    """Return one signature column per non-empty set: its minima under all permutations, followed by its maxima.

    For two sets, each minimum or maximum matches with probability equal to their Jaccard similarity. The two values of
    a permutation come from different elements, which reduces the variance of the estimate.
    """
    values = (shingles.hashes >> 32).astype(np.uint32)
    starts = shingles.bounds[:-1][shingles.sizes > 0]
    extremes = np.empty((2, permutations, len(starts)), np.uint32)
    coefficients = (
        mix64(np.arange(permutations, dtype=np.uint64)).view(np.uint32).reshape(-1, 2)
    )
    for i, (multiplier, offset) in enumerate(coefficients):
        permuted = values * (multiplier | 1) + offset
        extremes[:, i] = np.minimum.reduceat(permuted, starts), np.maximum.reduceat(
            permuted, starts
        )
    return np.concatenate(extremes)


def _lsh_buckets(shingles: Terms, resemblance: MinHashConfig) -> pa.Array:
    signatures = min_max_signatures(shingles, resemblance.permutations)
    n_bands = len(signatures) // resemblance.band_rows
    keys = mix64(np.arange(n_bands, dtype=np.uint64))[:, None]
    for row in range(resemblance.band_rows):
        keys = mix64(keys ^ signatures[row :: resemblance.band_rows])
    return to_list_array(keys.T.ravel().view(np.int64), n_bands * (shingles.sizes > 0))


def _parity_bitmaps(shingles: Terms) -> pa.Array:
    """Build one bitmap per set, in which each element flips one bit (Sandes et al. 2020).

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. The number
    of 64-bit words in a bitmap is a power of two, so a longer bitmap can be XOR-folded to the length of a shorter one.
    """
    n_words = 2 ** np.ceil(
        np.log2(np.maximum(1, shingles.sizes * _PARITY_BITS_PER_SHINGLE / 64))
    ).astype(np.int64)
    bounds = 64 * sizes_to_bounds(n_words)
    bits = np.repeat(bounds[:-1], shingles.sizes) + (
        shingles.hashes.view(np.int64) & np.repeat(64 * n_words - 1, shingles.sizes)
    )
    parities = np.bincount(bits, minlength=bounds[-1]).astype(np.uint8) & 1
    return to_binary_array(np.packbits(parities), 8 * n_words)


def _compute_signatures(texts: pa.Array, resemblance: MinHashConfig) -> pa.Array:
    shingles, _ = tokenize_words(texts).shingles(resemblance.width).counted()
    digests = np.column_stack(
        [
            segment_sums(shingles.hashes, shingles.bounds),
            segment_sums(mix64(shingles.hashes), shingles.bounds),
        ]
    )
    return to_struct_array(
        n_shingles=shingles.sizes,
        digest=to_binary_array(digests.ravel(), np.full(len(texts), 2)),
        buckets=_lsh_buckets(shingles, resemblance),
        parities=_parity_bitmaps(shingles),
    )


def _candidate_mask(
    tile: pa.RecordBatch, rows: np.ndarray, threshold: float
) -> np.ndarray:
    """Compare ``rows`` with every row in the tile, returning false where set sizes or bitmaps rule out a match."""
    sizes = tile["n_shingles"].to_numpy()
    bitmaps = [
        np.frombuffer(bitmap, np.uint64) for bitmap in tile["parities"].to_pylist()
    ]
    lengths = np.array([len(bitmap) for bitmap in bitmaps])
    min_distance = np.abs(sizes[rows, None] - sizes)
    for length in set(lengths.tolist()):
        foldable = np.flatnonzero(lengths >= length)
        folded = np.array(
            [np.bitwise_xor.reduce(bitmaps[i].reshape(-1, length)) for i in foldable]
        )
        for row in np.flatnonzero(lengths[rows] >= length):
            hamming = np.bitwise_count(
                folded ^ folded[foldable.searchsorted(rows[row])]
            ).sum(axis=1, dtype=np.int64)
            min_distance[row, foldable] = np.maximum(
                min_distance[row, foldable], hamming
            )
    return min_distance <= (sizes[rows, None] + sizes) * (
        (1 - threshold) / (1 + threshold) + _ROUNDING_TOLERANCE
    )


def _sample_candidate_pairs(tile: pa.RecordBatch, threshold: float) -> Pairs:
    is_candidate = _candidate_mask(tile, np.arange(len(tile)), threshold)
    np.fill_diagonal(is_candidate, False)
    seeds = mix64(
        (tile["doc_id"].to_numpy() ^ tile["bucket"].to_numpy()).view(np.uint64)
    )
    priorities = (seeds[:, None] * seeds) | 1
    rows = np.flatnonzero(is_candidate.any(axis=1))
    return rows, (priorities * is_candidate).argmax(axis=1)[rows]


def _pairs_across_components(tile: pa.RecordBatch, threshold: float) -> Pairs:
    (left, right), component = sides(tile), tile["component"].to_numpy()
    row, column = np.nonzero(
        _candidate_mask(tile, left, threshold)[:, right]
        & (component[left, None] != component[right])
    )
    return left[row], right[column]


def _propose(
    tiles: DataFrame, choose: Callable[[pa.RecordBatch, float], Pairs], threshold: float
) -> DataFrame:
    """Return the id pairs ``(a, b)`` that ``choose`` selects per tile. Most tiles are tiny, so tasks stream them."""
    keys = ("bucket", *TILE_KEYS)

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_pairs = (
            tile["doc_id"].to_numpy()[np.stack(choose(tile, threshold))]
            for tile in runs(batches, keys)
        )
        while chunk := list(islice(id_pairs, 64)):
            yield pa.record_batch(list(np.hstack(chunk)), ["a", "b"])

    return (
        tiles.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(generate_pairs, "a long, b long")
    )


def _sampled_pairs(members: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Sample up to two candidates per document. Block assignment is hashed independently for each bucket."""
    block = F.pmod(F.xxhash64("bucket", "doc_id"), F.ceil(F.col("size") / block_rows))
    candidates = _propose(
        replicate_to_tiles(members, block, F.array("block")),
        _sample_candidate_pairs,
        threshold,
    )
    sampled_ids = F.array(
        F.min_by("b", F.xxhash64("a", "b")), F.max_by("b", F.xxhash64("a", "b"))
    )
    return (
        candidates.groupBy("a")
        .agg(sampled_ids.alias("drawn"))
        .select("a", F.explode("drawn").alias("b"))
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return buckets spanning multiple components, with the ``largest`` one and the member count of the ``others``."""
    component_counts = (
        members.groupBy("bucket", "size", "component")
        .count()
        .filter(F.col("count") < F.col("size"))
    )
    largest = F.max(F.struct("count", "component"))
    n_others = F.sum("count") - F.max("count")
    buckets = component_counts.groupBy("bucket").agg(
        largest.alias("largest"), n_others.alias("others")
    )
    return materialize(buckets.filter(F.col("others") > 0))


def _find_isolated_members(
    members: DataFrame, texts: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Return the ``members`` that cannot match any other because too many of their shingles are unique to them.

    This needs a single shingle count, in which boilerplate shingles are combined map-side before the shuffle.
    """

    def hash_distinct_shingles(chunk: pa.Array) -> pa.Array:
        shingles, _ = tokenize_words(chunk).shingles(resemblance.width).counted()
        return to_list_array(shingles.hashes.view(np.int64), shingles.sizes)

    texts = texts.join(members.select("doc_id").distinct(), "doc_id")
    shingle_sets = texts.select(
        "doc_id",
        map_text_chunks("text", hash_distinct_shingles, "array<long>").alias(
            "shingles"
        ),
    )
    exploded = shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    doc_frequencies = exploded.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    single_text_ids = texts.groupBy("doc_id").count().filter(F.col("count") == 1)
    member_stats = members.join(
        unique_counts.join(single_text_ids, "doc_id", "left_semi"), "doc_id"
    )
    return member_stats.filter(
        1 - F.col("own") / F.col("n_shingles")
        < resemblance.threshold - _ROUNDING_TOLERANCE
    )


def _remaining_pairs(
    members: DataFrame, texts: DataFrame, resemblance: MinHashConfig, block_rows: int
) -> DataFrame:
    """Return all cross-component candidate pairs, skipping block pairs within a bucket's largest component."""
    mixed_buckets = _find_multi_component_buckets(members)
    hot_buckets = mixed_buckets.filter(F.col("others") > block_rows)
    if not hot_buckets.isEmpty():
        hot_members = materialize(
            members.join(hot_buckets, "bucket", "left_semi").select(
                "bucket", "doc_id", "n_shingles"
            )
        )
        members = members.join(mixed_buckets, "bucket", "left_semi")
        members = materialize(
            members.join(
                _find_isolated_members(hot_members, texts, resemblance),
                ["bucket", "doc_id"],
                "left_anti",
            )
        )
        mixed_buckets = _find_multi_component_buckets(members)

    in_largest = F.col("component") == F.col("largest.component")
    doc_hash = F.xxhash64("doc_id")
    n_largest_blocks = F.ceil(F.col("largest.count") / block_rows)
    n_other_blocks = F.ceil(F.col("others") / block_rows)
    block = F.when(
        in_largest, n_other_blocks + F.pmod(doc_hash, n_largest_blocks)
    ).otherwise(F.pmod(doc_hash, n_other_blocks))
    paired_blocks = block_range(
        F.when(in_largest, n_other_blocks).otherwise(n_other_blocks + n_largest_blocks)
    )
    tiles = replicate_to_tiles(
        members.join(mixed_buckets, "bucket"), block, paired_blocks
    ).drop("largest", "others")
    return _propose(tiles, _pairs_across_components, resemblance.threshold)


def _confirmed(
    pairs: DataFrame, texts: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_near_duplicate(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(
            [resemblance.holds(a.as_py(), b.as_py()) for a, b in zip(first, second)],
            pa.bool_(),
        )

    pairs = pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    text_pairs = pairs.join(texts.toDF("a", "first"), "a").join(
        texts.toDF("b", "second"), "b"
    )
    return text_pairs.filter(is_near_duplicate("first", "second")).select("a", "b")


def _cluster_distinct_docs(
    signatures: DataFrame, docs: DataFrame, resemblance: MinHashConfig, block_rows: int
) -> DataFrame:
    """Return the connected components of the documents in the deduplicated ``signatures``."""
    entries = signatures.select(
        "doc_id", "n_shingles", "parities", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = materialize(
        prefilter_by_keys(entries, shared_buckets.select("bucket")).join(
            shared_buckets, "bucket"
        )
    )
    texts = materialize(
        prefilter_by_keys(docs.dropna(), members.select("doc_id")).distinct()
    )

    sampled = _sampled_pairs(members, resemblance.threshold, block_rows)
    components = find_connected_components(_confirmed(sampled, texts, resemblance))
    remaining = _remaining_pairs(
        with_component(members, "doc_id", components), texts, resemblance, block_rows
    )
    return find_connected_components(
        _confirmed(remaining, texts, resemblance).unionByName(components.toDF("a", "b"))
    )


def near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig(), block_rows: int = 512
) -> DataFrame:
    """Cluster documents with near-duplicate ``text``, including transitive matches.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and
    ``kept`` (whether the two ids are equal). Text is split on whitespace and A-Z are lowercased. A text shorter than
    the shingle width forms a single shingle; long texts are not truncated. Documents with identical shingle sets are
    deduplicated first, and no task holds more than two blocks of about ``block_rows`` signatures.

    Rows with a null id, or with null or blank text, match nothing and are kept. Each id is assumed to identify one
    text, so duplicate rows get the same result. Other columns are ignored, and empty input returns no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signature = map_text_chunks(
        "text", lambda texts: _compute_signatures(texts, resemblance), _SIGNATURE_SCHEMA
    )
    signatures = materialize(
        docs.select("doc_id", signature.alias("signature")).select(
            "doc_id", "signature.*"
        )
    )
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    signatures = signatures.withColumn("digest", F.when(is_matchable, F.col("digest")))

    agg_exprs = (
        F.first(name).alias(name) for name in ("n_shingles", "buckets", "parities")
    )
    deduplicated = materialize(
        signatures.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *agg_exprs)
    )
    components = _cluster_distinct_docs(deduplicated, docs, resemblance, block_rows)

    digest_components = with_component(deduplicated, "doc_id", components).select(
        "digest", "component"
    )
    component_id = F.coalesce("component", "doc_id")
    return signatures.join(digest_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
