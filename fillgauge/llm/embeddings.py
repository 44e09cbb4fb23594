"""Exact near-duplicate search over embeddings, using tiled 8-bit dot products with a bounded quantisation error."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.llm.graph import (
    find_connected_components,
    find_local_roots,
    with_component,
)
from fillgauge.llm.tiles import TILE_KEYS, block_range, replicate_to_tiles, sides
from fillgauge.operators.skew import join_key_aggregates
from fillgauge.scratch import materialize

_MAX_QUANTIZED_VALUE = 127
# Safety margins that exceed the rounding error of computing a bound, in double and single precision respectively.
_ROUNDING_TOLERANCE = 1e-9
_FLOAT32_TOLERANCE = 1e-6
# Matrix products with this many vectors per side fit in the CPU cache.
_ROWS_PER_BATCH = 512
_CELLS_PER_BATCH = _ROWS_PER_BATCH**2
# This many blocks give enough tiles to parallelise a group. Beyond that, blocks grow before more are added.
_TARGET_BLOCKS = 8


@dataclass(frozen=True)
class Quantised:
    """Unit vectors approximated as ``scale * codes``. ``error`` is the L2 norm of each quantisation residual."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scale = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTIZED_VALUE
        codes = np.rint(unit_vectors / scale[:, None]).astype(np.int8)
        return cls(
            codes, scale, np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)
        )

    def __getitem__(self, rows: np.ndarray) -> "Quantised":
        return Quantised(self.codes[rows], self.scale[rows], self.error[rows])

    def _products(self, other: "Quantised") -> np.ndarray:
        """Compute dot products of the codes with BLAS, in a float type that represents every partial sum exactly."""
        exact_dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
            else np.float64
        )
        return self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T

    def highest_cosines(self, other: "Quantised") -> np.ndarray:
        """Return a matrix of upper bounds on the true cosine similarities.

        With x = x' + e and y = y' + f, x.y = x'.y' + e.y + x'.f, and by Cauchy-Schwarz the last two terms are at most
        |e| + (1 + |e|)|f|.
        """
        margins = np.outer(1 + self.error, 1 + other.error) - (1 - _ROUNDING_TOLERANCE)
        return self._products(other) * np.outer(self.scale, other.scale) + margins

    def may_reach(
        self, other: "Quantised", threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices where ``highest_cosines`` is at least ``threshold``.

        Most rows have no such column, so a much cheaper per-row bound prunes them first.
        """
        products = self._products(other)
        products *= other.scale.astype(products.dtype)
        margin = (1 + self.error) * (1 + other.error.max()) - (1 - _FLOAT32_TOLERANCE)
        candidate_rows = np.flatnonzero(
            products.max(axis=1) * self.scale + margin >= threshold
        )
        row_idx, col_idx = np.nonzero(
            self[candidate_rows].highest_cosines(other) >= threshold
        )
        return candidate_rows[row_idx], col_idx


def _cosine_similarities(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, y) / np.sqrt(
        np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y)
    )


def _links(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield bounded batches of the unique index pairs from ``low`` and ``high`` whose cosine reaches ``threshold``."""

    def quantise_batches(indices: np.ndarray) -> list[tuple[np.ndarray, Quantised]]:
        starts = range(0, len(indices), _ROWS_PER_BATCH)
        return [
            (batch, Quantised.of(vectors[batch]))
            for batch in (indices[i : i + _ROWS_PER_BATCH] for i in starts)
        ]

    is_self_join = np.array_equal(low, high)
    batch_pairs = (
        combinations_with_replacement(quantise_batches(low), 2)
        if is_self_join
        else product(quantise_batches(low), quantise_batches(high))
    )
    for (rows, left), (columns, right) in batch_pairs:
        row_idx, col_idx = left.may_reach(right, threshold)
        if not len(row_idx):
            continue
        candidates = np.stack([rows[row_idx], columns[col_idx]])
        if is_self_join:
            candidates = candidates[:, candidates[0] < candidates[1]]
        for pairs in np.array_split(
            candidates,
            1 + candidates.size * vectors.shape[1] // _CELLS_PER_BATCH,
            axis=1,
        ):
            yield pairs[:, _cosine_similarities(*vectors[pairs]) >= threshold]


def _summarise_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and local component root of each vector that has links in the tile."""
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = (
        pc.list_flatten(tile["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(tile), -1)
    )
    # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring extreme components.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for pairs in _links(vectors, *sides(tile), threshold):
        np.add.at(n_links, pairs.ravel(), copies[pairs[::-1].ravel()])
        root_pairs = roots[pairs]
        root_map = np.arange(len(tile))
        old_roots, new_roots = find_local_roots(
            *root_pairs[:, root_pairs[0] != root_pairs[1]]
        )
        root_map[old_roots] = new_roots
        roots = root_map[roots]
    return pa.table({"a": ids, "b": ids[roots], "n_links": n_links}).filter(n_links > 0)


def block_count(
    n_vectors: Column, dimensions: Column, block_rows: int, block_values: int
) -> Column:
    """Return the number of blocks in a group, which is also each vector's replication factor in the shuffle."""
    n_small_blocks = F.ceil(n_vectors / block_rows)
    n_large_blocks = F.ceil(n_vectors * dimensions / block_values)
    return F.least(n_small_blocks, F.greatest(n_large_blocks, F.lit(_TARGET_BLOCKS)))


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: Sequence[str] = (),
    block_rows: int = 2_048,
    block_values: int = 2**21,
) -> DataFrame:
    """Link ``embedding`` arrays whose float64 cosine similarity is at least ``threshold``, with no false negatives.

    For every row, returns ``vec_id``, ``n_links`` (the number of other rows linked to it), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that is its own id). Vectors are compared only if they
    have the same dimension and the same values in the ``within`` columns. Exact duplicates are compared once. Runtime
    is quadratic in a group's distinct vectors, so a large table needs a cluster label in ``within``. The work is
    distributed over tiles of two blocks. A block has about ``block_rows`` vectors, and in a large group grows up to
    ``block_values`` elements.

    A row has no links and is kept if its id or any ``within`` value is null, or if its vector is null, empty, zero, or
    has a null or non-finite element. Repeated rows count as exact duplicates and get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(
            f"A cosine threshold lies between -1 and 1, not at {threshold}."
        )
    embedding = F.col("embedding")
    is_valid = F.forall(embedding, lambda x: F.abs(x) < float("inf")) & F.exists(
        embedding, lambda x: x != 0
    )
    for name in ("vec_id", *within):
        is_valid &= F.col(name).isNotNull()
    keys = (F.col(name).alias(f"key_{n}") for n, name in enumerate(within))
    group_key = F.struct(F.size(embedding).alias("dimensions"), *keys)
    digest = F.when(
        is_valid,
        F.array(*(F.xxhash64(F.lit(seed), group_key, embedding) for seed in range(2))),
    )
    hashed = vectors.select(
        F.col("vec_id").cast("long"),
        embedding,
        group_key.alias("group"),
        digest.alias("digest"),
    )

    deduped = materialize(
        hashed.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("group", "embedding")),
        )
    )
    n_blocks = block_count(
        F.col("count"), F.col("group.dimensions"), block_rows, block_values
    )
    block_counts = (
        deduped.groupBy("group").count().select("group", n_blocks.alias("blocks"))
    )
    with_block_counts = join_key_aggregates(
        deduped.drop("digest"), block_counts, ["group"]
    )
    tiles = replicate_to_tiles(
        with_block_counts,
        F.pmod(F.xxhash64("vec_id"), "blocks"),
        block_range(F.col("blocks")),
    )
    summaries = materialize(
        tiles.groupBy("group", *TILE_KEYS).applyInArrow(
            lambda tile: _summarise_tile(tile, threshold),
            "a long, b long, n_links long",
        )
    )

    link_counts = summaries.groupBy(F.col("a").alias("vec_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    clustered = with_component(
        deduped.join(link_counts, "vec_id", "left"),
        "vec_id",
        find_connected_components(summaries),
    )
    linked = clustered.select(
        "digest",
        "component",
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
    )
    component_id = F.coalesce("component", "vec_id")
    return hashed.join(linked.filter(F.col("n_links") > 0), "digest", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
