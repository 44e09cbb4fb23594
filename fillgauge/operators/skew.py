"""Handle data skew, so that a hot key does not end up in a single task.

Map-side aggregation removes the skew from a hot key. However, it only adds overhead when keys are mostly unique, and it
prevents shuffling by anything but the key. Hot keys are therefore detected first, in a pass that shuffles only counts.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.functions.numeric import clamp
from fillgauge.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# A group is hot if it exceeds an even share by this fraction of all rows, with the excess clamped to these row counts.
EXCESS_SHARE = 0.04
EXCESS_ROWS = (10_000, 2_000_000)

# A row takes hundreds of bytes in a chain of sorts, windows and aggregates, but often only ten in a shuffle.
ROWS_PER_TASK = 250_000

_MIN_SHARES = 100
_LANES = 4_096


def repartition_by_row_count(
    df: DataFrame, key: Sequence[str], count: int
) -> DataFrame:
    """Repartition by ``key``, targeting ``ROWS_PER_TASK`` rows per task given the approximate row ``count``.

    Adaptive query execution (AQE) only coalesces a window's partitions, and does so by compressed size. With AQE alone,
    memory per task would grow with the input.
    """
    if count <= ROWS_PER_TASK:
        return df
    return df.repartition(
        max(
            ceil(count / ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
        ),
        *key,
    )


def _find_skewed_groups(sizes: DataFrame, group: Column, num_splits: int) -> list[int]:
    """Return the ``group`` values (fewer than ``num_splits``) whose ``count`` far exceeds total / ``num_splits``."""
    total = F.sum("count")
    threshold = sizes.agg(
        total / num_splits + clamp(EXCESS_SHARE * total, *EXCESS_ROWS)
    ).scalar()
    return [
        row[0]
        for row in sizes.filter(F.col("count") > threshold).select(group).collect()
    ]


def apply_with_skew_handling(
    df: DataFrame,
    key: Sequence[str],
    hot: Transform,
    ordinary: Transform,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest. The two transforms must be equivalent.

    Intended for low-cardinality keys. A key is hot if it would overload a shuffle partition. The remaining rows go
    through ``repartition_by_row_count``. Pass ``sizes`` if the ``count`` per key is already available.
    """
    key_hash = F.xxhash64(*key)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = materialize(df.groupBy(*key).count()) if sizes is None else sizes
    count = sizes.agg(F.zeroifnull(F.sum("count"))).first()[0]
    hot_hashes = _find_skewed_groups(
        sizes, key_hash, max(num_partitions, _MIN_SHARES, count // ROWS_PER_TASK)
    )
    if not hot_hashes:
        return ordinary(repartition_by_row_count(df, key, count))
    is_hot = key_hash.isin(hot_hashes)
    return ordinary(
        repartition_by_row_count(df.filter(~is_hot), key, count)
    ).unionByName(hot(df.filter(is_hot)))


def deduplicate_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate heavily repeated rows. Other duplicates may remain.

    Rows with the same ``key`` must be duplicates. There are too many keys to count individually, so they are hashed
    into buckets. Buckets normally fill evenly, so an oversized one indicates a hot key.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(_LANES))
    hot_buckets = _find_skewed_groups(
        df.groupBy(bucket.alias("lane")).count(), F.col("lane"), _LANES
    )
    if not hot_buckets:
        return df
    return df.filter(~bucket.isin(hot_buckets)).unionByName(
        df.filter(bucket.isin(hot_buckets)).distinct()
    )


def join_key_aggregates(
    df: DataFrame, aggregates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join per-key aggregates onto every row, like a window aggregate but without sending each key to one task.

    AQE splits a skewed join only when both sides come directly from a shuffle. An aggregate is already partitioned by
    its key and would be joined in place, so the join key is recomputed to force a shuffle.
    """
    return df.join(
        aggregates.withColumns({name: F.greatest(name, name) for name in key}),
        list(key),
        "left",
    )
