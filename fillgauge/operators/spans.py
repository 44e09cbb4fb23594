"""Aggregate a time series over fixed-length spans around given timestamps.

A span is a ``range`` of milliseconds relative to a row's timestamp. A range join between timestamps and events would
grow with the product of their densities. Instead, time is split into blocks of the span's length, so that every span is
a suffix of one block plus a prefix of the next (van Herk 1992; Gil and Werman 1993). Running aggregates within each
block compute all prefixes and suffixes in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillgauge.functions.aggregates import Measures, build_aggregations
from fillgauge.functions.numeric import ratio
from fillgauge.functions.time import floor_to
from fillgauge.operators.cells import build_probes, with_cell
from fillgauge.operators.narrowing import prefilter_by_keys
from fillgauge.operators.skew import repartition_by_row_count, join_key_aggregates

_SLOTS_PER_SPAN = 4


def prefilter_by_spans(
    events: DataFrame, event_time_col: str, times: DataFrame, span: range
) -> DataFrame:
    """Keep ``events`` within the span of any of the ``times``, and some just outside. ``times`` has keys and ``ts``."""
    slot_ms = max(len(span) // _SLOTS_PER_SPAN, 1)
    ts = F.col("ts")
    slot_starts = F.sequence(
        floor_to(ts + span[0], slot_ms), ts + span[-1], F.lit(slot_ms)
    )
    slots = times.withColumn("slot", F.explode(slot_starts)).drop("ts")
    return prefilter_by_keys(
        events.withColumn("slot", floor_to(event_time_col, slot_ms)), slots
    ).drop("slot")


def _span_boundaries(
    df: DataFrame, keys: Sequence[str], time_col: str, span: range
) -> DataFrame:
    """Return two probes per distinct timestamp: the start of its span (flagged ``opens``) and the exclusive end."""
    probes = (
        df.select(*keys, time_col)
        .distinct()
        .withColumn("opens", F.explode(F.lit([True, False])))
    )
    return probes.withColumn(
        "at", F.col(time_col) + F.when(F.col("opens"), span.start).otherwise(span.stop)
    )


def _assign_blocks(points: DataFrame, bounds: DataFrame, span: range) -> DataFrame:
    events = points.unionByName(bounds, allowMissingColumns=True)
    return events.withColumns(
        {"block": floor_to("at", len(span)), "is_point": F.isnull("opens")}
    )


def _with_span_cell(
    events: DataFrame, df: DataFrame, keys: Sequence[str], time_col: str, span: range
) -> DataFrame:
    """Add ``at``, the end of each event's cell. A cell lies entirely inside or outside each row's span."""
    offsets = [span.start - 1, span.stop - 1]
    return with_cell(events, build_probes(df, keys, time_col, offsets), keys, offsets)


def span_aggregate(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: range,
    measures: Measures,
) -> DataFrame:
    """Add ``measures`` aggregated over the ``events`` whose ``ts`` is in each row's span. Empty spans yield nulls."""
    cells = (
        _with_span_cell(events, df, keys, time_col, span)
        .groupBy(*keys, "at")
        .agg(*build_aggregations(measures))
    )
    block_window = Window.partitionBy("block", *keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix = block_window.orderBy("at", "is_point")
    suffix = block_window.orderBy(F.desc("at"), F.desc("is_point"))
    partial_aggs = {
        name: F.when(F.col("opens"), agg_func(name).over(suffix)).otherwise(
            agg_func(name).over(prefix)
        )
        for name, agg_func in measures.items()
    }
    bounds = (
        _assign_blocks(cells, _span_boundaries(df, keys, time_col, span), span)
        .withColumns(partial_aggs)
        .filter(~F.col("is_point"))
    )
    return join_key_aggregates(
        df,
        bounds.groupBy(*keys, time_col).agg(*build_aggregations(measures)),
        [*keys, time_col],
    )


def _block_boundaries(
    events: DataFrame, keys: Sequence[str], span: range, value_col: str
) -> DataFrame:
    """Return points just outside both ends of each block, with the value forward-filled from preceding blocks."""
    # This window has one row per block, so it scales with the time range rather than the data volume.
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_value = F.max_by(value_col, F.when(F.col("is_point"), F.col("at")))
    blocks = events.groupBy(*keys, "block").agg(
        F.last(last_value, ignorenulls=True).over(preceding).alias(value_col)
    )
    boundary_times = F.array(F.col("block") - 1, F.col("block") + len(span))
    return blocks.withColumn("at", F.explode(boundary_times)).withColumn(
        "is_point", F.lit(True)
    )


def downsample_steps(
    series: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: range,
    value_col: str,
    partition_cols: Sequence[str],
) -> DataFrame:
    """Downsample ``series`` to at most two steps per cell, preserving its ``span_time_weighted_mean``.

    The last step of each cell is kept, and the others are merged into their time-weighted mean. ``partition_cols`` are
    the columns that ``series`` is already partitioned by, including the keys, which avoids a shuffle.
    """
    duration_ms = F.lead("ts").over(
        Window.partitionBy(*partition_cols, "at").orderBy("ts")
    ) - F.col("ts")
    steps = _with_span_cell(series, df, keys, time_col, span).withColumn(
        "held_ms", duration_ms
    )
    mean = ratio(F.sum(F.col("held_ms") * F.col(value_col)), F.sum("held_ms"))
    cells = steps.groupBy(*partition_cols, "at").agg(
        F.struct(F.min("ts").alias("ts"), mean.alias(value_col)).alias("earlier"),
        F.struct(
            F.max("ts").alias("ts"), F.max_by(value_col, "ts").alias(value_col)
        ).alias("last"),
    )
    return cells.select(*keys, F.inline(F.array("earlier", "last"))).filter(
        F.isnotnull(value_col)
    )


def span_time_weighted_mean(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: range,
    value_col: str,
) -> DataFrame:
    """Add ``time_mean``, a step function's mean over each row's span, and ``covered_ms``, the time that had a value.

    ``series`` has one row per key and ``ts``, and is read three times. Each value applies until the next one, so only
    the time before the first value is uncovered.
    """
    points = series.select(*keys, F.col("ts").alias("at"), value_col)
    events = _assign_blocks(points, _span_boundaries(df, keys, time_col, span), span)
    padded = events.unionByName(
        _block_boundaries(events, keys, span, value_col), allowMissingColumns=True
    )
    events = repartition_by_row_count(padded, ["block", *keys], events.count())

    block_window = Window.partitionBy("block", *keys).orderBy("at", "is_point")
    previous_value = F.last(value_col, ignorenulls=True).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_start = F.greatest(F.lag("at").over(block_window), "block")
    # Each event covers the interval since the previous event.
    duration_ms = F.when(previous_value.isNotNull(), F.col("at") - interval_start)
    steps = events.withColumns(
        {"ms": duration_ms, "area": duration_ms * previous_value}
    )

    # Sum the suffix directly: block total minus prefix would lose precision if the prefix contained an extreme value.
    prefix = (
        Window.partitionBy("block", *keys)
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    suffix = (
        Window.partitionBy("block", *keys)
        .orderBy(F.desc("at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def partial_sum(name: str) -> Column:
        return F.zeroifnull(
            F.when(F.col("opens"), F.sum(name).over(suffix)).otherwise(
                F.sum(name).over(prefix)
            )
        )

    bounds = steps.withColumns(
        {"ms": partial_sum("ms"), "area": partial_sum("area")}
    ).filter(~F.col("is_point"))
    means = bounds.groupBy(*keys, time_col).agg(
        F.sum("ms").alias("covered_ms"),
        ratio(F.sum("area"), F.sum("ms")).alias("time_mean"),
    )
    return join_key_aggregates(df, means, [*keys, time_col])
