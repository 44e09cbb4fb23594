"""Partition the pairwise comparisons within an arbitrarily large group into tiles of bounded size.

A group's rows are hashed into *blocks*. A *tile* pairs a block with another block or with itself, so each pair of rows
is compared in exactly one tile. Pairs exist only inside a task and are never materialized as DataFrame rows.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ("low_block", "high_block")


def block_range(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0), n_blocks - 1)


def replicate_to_tiles(
    df: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each row to every tile that pairs its ``block`` with a block in the ``partner_blocks`` array."""
    replicated = df.withColumn("block", block).withColumn(
        "partner", F.explode(partner_blocks)
    )
    key_columns = F.least("block", "partner"), F.greatest("block", "partner")
    return replicated.withColumns(dict(zip(TILE_KEYS, key_columns))).drop("partner")


def sides(tile) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the low and high blocks in a single tile's Arrow batch or table."""
    block_ids = tile["block"].to_numpy()
    low_idx, high_idx = (
        np.flatnonzero(block_ids == tile[key][0].as_py()) for key in TILE_KEYS
    )
    return low_idx, high_idx
