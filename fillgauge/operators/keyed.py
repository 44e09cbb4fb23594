"""Deduplicate, compare and upsert rows by key. Keys may be heavily skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.operators.narrowing import prefilter_by_keys


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_cols, *other_cols)).alias("chosen")
    )
    return deduplicated.select(*keys, "chosen.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_cols``. Each task shuffles one row per key, so hot keys add no cost."""
    return _select_one_per_key(df, keys, order_cols, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_cols``."""
    return _select_one_per_key(df, keys, order_cols, F.max)


def join_old_and_new(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Full-outer-join two tables into ``old`` and ``new`` structs per key, null on the side that lacks the key.

    Comparing the structs treats null fields as equal.
    """
    return old.select(*keys, F.struct(*value_cols).alias("old")).join(
        new.select(*keys, F.struct(*value_cols).alias("new")), list(keys), "full"
    )


def find_upsert_changes(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[Column, Column], Column] = lambda old, new: new,
) -> DataFrame:
    """Return the rows that upserting ``updates`` would insert or change, in the format of ``join_old_and_new``.

    Both inputs must have one row per key. ``resolve`` takes a key's existing and incoming values as structs and returns
    the values to keep. By default the update overwrites the existing values.
    """
    old, new = F.col("old"), F.col("new")
    value_cols = [name for name in updates.columns if name not in keys]
    joined = join_old_and_new(
        prefilter_by_keys(target, updates.select(*keys)), updates, keys, value_cols
    ).filter(new.isNotNull())
    return joined.withColumn(
        "new", F.when(old.isNull(), new).otherwise(resolve(old, new))
    ).filter(~old.eqNullSafe(new))


def keep_latest_by(order_cols: Sequence[str]) -> Callable[[Column, Column], Column]:
    """Build a conflict resolver that keeps the latest version by ``order_cols``, so upserts can arrive out of order."""

    def version(record: Column) -> Column:
        return F.struct(*(record[name].alias(name) for name in order_cols))

    return lambda old, new: F.when(version(new) > version(old), new).otherwise(old)
