"""SimHash fingerprints (Charikar 2002) and exact Hamming search with multi-index hashing (Norouzi et al. 2012)."""

from itertools import combinations, pairwise

import numpy as np

from fillgauge.llm.arrays import parent_indices, concat_ranges

FINGERPRINT_BITS = 64

# Lookup table mapping each byte value to its bits, encoded as +1 (set) or -1 (unset).
_BIT_SIGNS = (
    2 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    - 1
)


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the weighted bitwise majority of each span of ``hashes``. Spans may overlap at no extra cost."""
    hash_bytes = np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)
    fingerprints = np.empty((len(starts), 8), np.uint8)
    prefix_sums = np.zeros((len(hashes) + 1, 8), np.int64)
    for byte_idx in range(8):
        np.cumsum(
            _BIT_SIGNS[hash_bytes[:, byte_idx]] * weights[:, None],
            axis=0,
            out=prefix_sums[1:],
        )
        fingerprints[:, byte_idx] = np.packbits(prefix_sums[ends] > prefix_sums[starts])
    return fingerprints.view(np.uint64).ravel()


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into ``blocks`` bit ranges. Any two within the radius differ by at most ``radius // blocks``
    bits in at least one block, so it is enough to probe each query block with up to that many bits flipped.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int) -> None:
        bounds = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
        self._stored, self._radius = fingerprints, radius
        self._masks = np.array(
            [2**high - 2**low for low, high in pairwise(bounds)], np.uint64
        )
        self._flips = [
            _flips(range(low, high), radius // blocks) for low, high in pairwise(bounds)
        ]
        self._entries = np.argsort(self._masks[:, None] & fingerprints, axis=1)
        self._keys = self._masks[:, None] & fingerprints[self._entries]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of all matches, sorted by ascending Hamming distance."""
        matches = []
        for mask, flip_masks, keys, entries in zip(
            self._masks, self._flips, self._keys, self._entries
        ):
            probes = ((queries & mask)[:, None] ^ flip_masks).ravel()
            starts = keys.searchsorted(probes)
            n_hits = keys.searchsorted(probes, "right") - starts
            query_idx = parent_indices(n_hits) // len(flip_masks)
            stored_idx = entries[concat_ranges(starts, n_hits)]
            distance = np.bitwise_count(queries[query_idx] ^ self._stored[stored_idx])
            matches.append(
                np.stack([distance, query_idx, stored_idx])[:, distance <= self._radius]
            )
        _, query_idx, stored_idx = np.unique(np.hstack(matches), axis=1)
        return query_idx, stored_idx


def _flips(bits: range, max_flips: int) -> np.ndarray:
    subsets = (
        subset for count in range(max_flips + 1) for subset in combinations(bits, count)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)
