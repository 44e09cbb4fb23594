"""Vectorized word tokenization and shingling, producing 64-bit hashes directly from Arrow buffers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fillgauge.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    sliding_uint64_view,
    mix64,
    concat_ranges,
    segment_sums,
)

SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Split words on ASCII whitespace and on any non-alphanumeric ASCII character, respectively.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Non-ASCII spaces and punctuation: Latin-1 marks, General Punctuation, and the ideographic space, comma and full stop.
_UNICODE_PUNCTUATION = (
    r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"
)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte chunks."""
    windows = sliding_uint64_view(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[sizes.clip(max=8)])
    long_idx = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_idx] - 1) // 8
    span_idx = np.repeat(long_idx, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = mix64(
        windows[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[(sizes[span_idx] - offsets).clip(max=8)]
    )
    hashes[long_idx] += segment_sums(
        mix64(tail_hashes + offsets.view(np.uint64)), sizes_to_bounds(tail_counts)
    )
    return hashes + sizes.view(np.uint64)


@dataclass(frozen=True)
class Terms:
    """Word or shingle hashes for a batch of texts. The terms of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def shingles(self, width: int) -> "Terms":
        """Return all ``width``-word shingles in order. A shorter text gives one shingle, or none if it has no words."""
        sizes = self.sizes
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        counts = np.maximum(sizes - width + 1, sizes > 0)
        bounds = sizes_to_bounds(counts)
        rolling = np.zeros(len(self.hashes), np.uint64)
        first_shingles = np.zeros(len(sizes), np.uint64)
        for step in range(width):
            rolling = (rolling ^ (rolling >> 29)) * GOLDEN_GAMMA + padded[
                step : step + len(rolling)
            ]
            first_shingles[sizes > step] = rolling[self.bounds[:-1][sizes > step]]
        hashes = rolling[concat_ranges(self.bounds[:-1], counts)]
        hashes[bounds[:-1][sizes > 0]] = first_shingles[sizes > 0]
        return Terms(mix64(hashes), bounds)

    def counted(self) -> tuple["Terms", np.ndarray]:
        """Return each text's distinct terms in ascending hash order, and their frequencies within that text."""
        hashes = self.hashes.copy()
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            hashes[start:end].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return Terms(
            hashes[run_starts[:-1]], np.searchsorted(run_starts, self.bounds)
        ), np.diff(run_starts)


def _find_word_spans(
    texts: pa.Array, translation: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the translated bytes of all texts, each word's start and size, and the bounds of each text's words."""
    data, bounds = to_utf8_buffer(texts)
    translated = np.frombuffer(
        np.insert(data, bounds, SPACE).tobytes().translate(translation), np.uint8
    )
    in_word = translated != SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    return (
        translated,
        starts,
        ends - starts,
        np.searchsorted(starts, bounds + np.arange(len(bounds))),
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")


def tokenize_words(texts: pa.Array, translation: bytes = WHITESPACE_TABLE) -> Terms:
    """Tokenize each text into word hashes, lowercasing A-Z. Null texts produce no words."""
    data, starts, sizes, bounds = _find_word_spans(texts, translation)
    return Terms(_hash_spans(data, starts, sizes), bounds)


def tokenize_normalized(texts: pa.Array) -> Terms:
    """Tokenize each text into word hashes after Unicode lowercasing, treating punctuation as whitespace."""
    return tokenize_words(_normalize_texts(texts), PUNCTUATION_TABLE)


def tokenize_with_stems(texts: pa.Array, stem_bytes: int = 5) -> Terms:
    """Hash each normalized word and its stem, a byte prefix that its inflected forms share in many languages."""
    data, starts, sizes, bounds = _find_word_spans(
        _normalize_texts(texts), PUNCTUATION_TABLE
    )
    words = _hash_spans(data, starts, sizes)
    stems = ~_hash_spans(data, starts, sizes.clip(max=stem_bytes))
    return Terms(np.column_stack([words, stems]).ravel(), 2 * bounds)
