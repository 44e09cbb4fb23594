"""Global row numbers and running aggregates over any sort order, without sending a whole key to one task.

Rows are range-partitioned into *slices* of roughly equal size, regardless of skew. Each slice is processed
independently, then adjusted by an aggregate of the preceding slices. Rows with equal sort keys stay in one slice, so
the sort order should end with tie-breaker columns.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fillgauge.functions.columns import ColumnOrName
from fillgauge.operators.skew import deduplicate_hot_keys
from fillgauge.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 2**33 - 1


def drop_adjacent_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], id_col: str
) -> DataFrame:
    """Drop rows with the same ``id_col`` as the previous row. Intended for small groups that need sorting anyway."""
    is_duplicate = F.lag(id_col).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    ) == F.col(id_col)
    return (
        df.withColumn("is_copy", is_duplicate.eqNullSafe(True))
        .filter(~F.col("is_copy"))
        .drop("is_copy")
    )


def sorted_distinct(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate, range-partition and sort in a single shuffle. Rows that tie on ``order_by`` must be duplicates."""
    row_number = F.row_number().over(
        Window.partitionBy(*order_by).orderBy(order_by[-1])
    )
    numbered = (
        deduplicate_hot_keys(df, order_by)
        .repartitionByRange(*order_by)
        .withColumn("copy_number", row_number)
    )
    return (
        numbered.filter(F.col("copy_number") == 1)
        .drop("copy_number")
        .sortWithinPartitions(*order_by)
    )


def assign_sorted_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add the range partition ID as ``slice``. The result is materialized because the boundaries are sampled."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )


def with_global_position(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``position``, the 1-based row number across the whole DataFrame."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_BITS)
    sliced = materialize(
        sorted_df.withColumns(
            {"slice": F.spark_partition_id(), "position": local_index}
        )
    )
    # Collects only one count per shuffle partition to the driver.
    sizes = dict(sliced.groupBy("slice").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))),
            initial=1,
        )
    )
    return sliced.withColumn(
        "position", F.col("position") + F.lit(offsets)[F.col("slice")]
    ).drop("slice")


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Mapping[str, str],
    agg_func: Callable[[ColumnOrName], Column],
    sliced: bool,
) -> DataFrame:
    """Add a running aggregate of each column. Each slice is seeded with a row that aggregates the preceding slices."""

    def apply_window(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {name: agg_func(source).over(window) for name, source in columns.items()}
        )

    unsliced = apply_window(df, _cumulative_window(keys, order_by))
    if not sliced:
        return unsliced
    slices = assign_sorted_slices(df, [*keys, *order_by])
    source_cols = set(columns.values())
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = slices.groupBy(*keys, "slice").agg(
        F.lit(True).alias("is_carried"),
        *(agg_func(agg_func(name)).over(preceding).alias(name) for name in source_cols)
    )
    slice_window = _cumulative_window(
        [*keys, "slice"], [F.isnull("is_carried"), *order_by]
    )
    running = apply_window(
        slices.unionByName(seed_rows, allowMissingColumns=True), slice_window
    )
    return running.filter(F.isnull("is_carried")).select(
        *(F.col(name).cast(dtype) for name, dtype in unsliced.dtypes)
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, str],
    sliced: bool = True,
) -> DataFrame:
    """Add exact cumulative sums that start from 0 and include the current row. Keys must not be null.

    ``totals`` maps output names to source columns. Pass ``sliced=False`` when every group is known to be small.
    """
    return _with_running_aggregate(
        df, keys, order_by, totals, F.sum, sliced
    ).withColumns({name: F.zeroifnull(name) for name in totals})


def running_min(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    column: str,
    sliced: bool = True,
) -> DataFrame:
    """Replace ``column`` with its cumulative minimum, including the current row. Otherwise like ``running_totals``."""
    return _with_running_aggregate(df, keys, order_by, {column: column}, F.min, sliced)
