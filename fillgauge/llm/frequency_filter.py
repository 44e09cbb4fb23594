"""A log-frequency Bloom filter (Talbot and Osborne 2007): counts of 64-bit keys in a few bits each, without the keys.

A count with bit length ``level`` is inserted as the entries ``(key, 1)`` to ``(key, level)``. A lookup probes them in
order until the first miss. Levels are never underestimated, and each additional level of overestimation is about a
hundred times less likely than the previous one. All bits of an entry are in one word, and all entries of a key are in
the part and segment selected by its leading bits, so tasks with sorted keys build separate pieces of the filter.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.llm.arrays import to_binary_array, mix64
from fillgauge.llm.batches import runs

BITS_PER_ENTRY = 12
MAX_LEVEL = 63
# Estimated count for each level: the geometric mean of its lower and upper bounds.
LEVEL_COUNTS = np.array(
    [
        0.0,
        *(
            (2 ** (level - 1) * (2**level - 1)) ** 0.5
            for level in range(1, MAX_LEVEL + 1)
        ),
    ]
)

_NUM_HASHES = 5
_PART_BITS, _SEGMENT_BITS = 5, 7
_SEGMENTS = 2**_SEGMENT_BITS
# Large enough that the entries of a single very frequent key cannot saturate its segment.
_MIN_SEGMENT_WORDS = 64
_LEVEL_SEEDS = mix64(np.arange(MAX_LEVEL + 1, dtype=np.uint64))


def count_to_level(count_col: str) -> Column:
    return F.length(F.bin(count_col))


def _segment_index(keys: np.ndarray) -> np.ndarray:
    return keys >> (64 - _PART_BITS - _SEGMENT_BITS)


def _entries(
    keys: np.ndarray, level: int, segment_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index (within the key's filter part) and bit mask of each key's entry at ``level``."""
    hashes = mix64(keys ^ _LEVEL_SEEDS[level])
    word_indices = (_segment_index(keys) & (_SEGMENTS - 1)) * segment_words + (
        ((hashes >> 32) * segment_words) >> 32
    )
    masks = np.zeros(len(keys), np.uint64)
    for hash_index in range(_NUM_HASHES):
        masks |= 1 << ((hashes >> (6 * hash_index)) & 63)
    return word_indices.view(np.int64), masks


@dataclass(frozen=True)
class FrequencyFilter:
    """A filter stored as its non-empty broadcast ``parts``, keyed by id. Each part has one row of words per segment."""

    parts: Mapping[int, Broadcast]

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the level of each key, or 0 if it is absent."""
        keys, levels = keys.view(np.uint64), np.zeros(len(keys), np.int64)
        part_ids = (keys >> (64 - _PART_BITS)).astype(np.uint8)
        for part_id, part in self.parts.items():
            words = part.value
            present = np.flatnonzero(part_ids == part_id)
            level = 0
            while len(present) and (level := level + 1) <= MAX_LEVEL:
                word_indices, masks = _entries(keys[present], level, words.shape[1])
                present = present[words.ravel()[word_indices] & masks == masks]
                levels[present] = level
        return levels


def _segment_row(segment: int, words: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"segment": [segment], "words": to_binary_array(words, np.array([len(words)]))}
    )


def _fill_segments(
    batches: Iterator[pa.RecordBatch], segment_words: int
) -> Iterator[pa.RecordBatch]:
    """Insert a partition's keys into a local filter and return the words of each segment they map to."""
    parts = defaultdict(lambda: np.zeros((_SEGMENTS, segment_words), np.uint64))
    touched = set()
    for batch in batches:
        keys = batch["key"].to_numpy().view(np.uint64)
        levels = batch["level"].to_numpy()
        segments = np.unique(_segment_index(keys)).tolist()
        touched.update(segments)
        for part_id in {segment // _SEGMENTS for segment in segments}:
            for level in range(1, levels.max() + 1):
                keys_to_insert = keys[
                    (keys >> (64 - _PART_BITS) == part_id) & (levels >= level)
                ]
                np.bitwise_or.at(
                    parts[part_id].ravel(),
                    *_entries(keys_to_insert, level, segment_words),
                )
    return (
        _segment_row(segment, parts[segment // _SEGMENTS][segment % _SEGMENTS])
        for segment in touched
    )


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for partials in runs(batches, ["segment"]):
        words = np.bitwise_or.reduce(
            [
                np.frombuffer(partial, np.uint64)
                for partial in partials["words"].to_pylist()
            ]
        )
        yield _segment_row(partials["segment"][0].as_py(), words)


def build_frequency_filter(counts: DataFrame, n_entries: int) -> FrequencyFilter:
    """Build a filter from the ``key`` and ``count`` columns. ``n_entries`` is the sum of the keys' levels.

    Parts are collected and broadcast one at a time, so the Python driver process never holds the whole filter.
    """
    segment_words = max(
        _MIN_SEGMENT_WORDS,
        ceil(n_entries * BITS_PER_ENTRY / 64 / _SEGMENTS / 2**_PART_BITS),
    )
    schema = "segment long, words binary"
    segments = (
        counts.select("key", count_to_level("count").alias("level"))
        .mapInArrow(lambda batches: _fill_segments(batches, segment_words), schema)
        .repartition(F.shiftright("segment", _SEGMENT_BITS))
        .sortWithinPartitions("segment")
        .mapInArrow(_merge_segments, schema)
    )
    parts = {}
    for part_id, rows in groupby(
        segments.toLocalIterator(), lambda row: row.segment // _SEGMENTS
    ):
        words = np.zeros((_SEGMENTS, segment_words), np.uint64)
        for row in rows:
            words[row.segment % _SEGMENTS] = np.frombuffer(row.words, np.uint64)
        parts[part_id] = counts.sparkSession.sparkContext.broadcast(words)
    return FrequencyFilter(parts)
