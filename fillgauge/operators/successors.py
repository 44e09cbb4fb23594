"""A scalable ``lead`` for keys with more rows than one task can sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillgauge.functions.time import floor_to


def with_next_value(
    df: DataFrame, keys: Sequence[str], column: str, bucket_widths: Sequence[int] = ()
) -> DataFrame:
    """Add ``next_<column>``, the next larger value within each key.

    ``column`` must hold integers that are unique per key, so a bucket has at most ``bucket_widths[0]`` rows. The last
    row of a bucket takes the minimum of the next non-empty bucket. That is found by recursing on the bucket minimums
    with the next width, a multiple of the first, and using one window per key once no widths remain.
    """
    next_col = f"next_{column}"
    if not bucket_widths:
        return df.withColumn(
            next_col, F.lead(column).over(Window.partitionBy(*keys).orderBy(column))
        )

    bucket = floor_to(column, bucket_widths[0])
    bucketed = df.withColumn("bucket", bucket)
    bucket_mins = (
        bucketed.groupBy(*keys, "bucket")
        .agg(F.min(column).alias(column))
        .drop("bucket")
    )
    next_mins = (
        with_next_value(bucket_mins, keys, column, bucket_widths[1:])
        .select(*keys, bucket, next_col)
        .toDF(*keys, "bucket", column)
    )
    combined = bucketed.unionByName(
        next_mins.filter(F.isnotnull(column)), allowMissingColumns=True
    )
    return (
        with_next_value(combined, [*keys, "bucket"], column)
        .filter(bucket == F.col("bucket"))
        .drop("bucket")
    )
