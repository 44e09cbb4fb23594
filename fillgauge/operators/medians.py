"""Exact medians for groups of any size. Spark's built-in ``median`` collects all values of a group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillgauge.scratch import materialize


def compute_sliced_medians(
    sliced: DataFrame, dimensions: Sequence[str], groups: Column, value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` for each group.

    Per-slice counts identify the slices that contain each group's median, so only rows in those slices are ranked.

    Args:
        sliced: rows from ``assign_sorted_slices``, ordered by ``value_col``, which must not be null.
        dimensions: the columns that ``groups`` depends on, which are also the fields of a group.
        groups: an array of structs identifying every group that a row belongs to.
    """
    slice_keys = [*dimensions, "slice"]
    base_counts = sliced.groupBy(*slice_keys).count()
    counts = (
        base_counts.select(F.inline(groups), "slice", "count")
        .groupBy(*slice_keys)
        .agg(F.sum("count").alias("count"))
    )

    group_window = Window.partitionBy(*dimensions)
    size = F.sum("count").over(group_window)
    offset = F.sum("count").over(group_window.orderBy("slice")) - F.col("count")
    median_slices = counts.withColumns(
        {"low": F.ceil(size / 2) - offset, "high": F.floor(size / 2) + 1 - offset}
    )
    median_slices = materialize(
        median_slices.filter((F.col("high") >= 1) & (F.col("low") <= F.col("count")))
    )

    return (
        sliced.select(F.inline(groups), "slice", value_col)
        .join(median_slices, slice_keys)
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*slice_keys).orderBy(value_col)),
        )
        .filter(F.col("position").between(F.col("low"), F.col("high")))
        .groupBy(*dimensions)
        .agg(F.avg(value_col).alias("median"))
    )
