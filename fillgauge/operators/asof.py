"""As-of lookups: find the last event at or before a given time, and the first event after it.

The lookup times are *probes*. They are sorted together with the events and scanned once, which avoids a range join.
Each key is partitioned into daily buckets, and both sides are first reduced to one row per cell, so bucket size is
bounded regardless of data volume or skew. Keys and times must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fillgauge.functions.aggregates import build_aggregations, runner_up
from fillgauge.functions.time import DAY_MS, HOUR_MS, SECOND_MS, day_of_ms, floor_to
from fillgauge.operators.cells import build_probes, with_cell
from fillgauge.operators.skew import join_key_aggregates


def _neighbour_values(window: WindowSpec) -> tuple[Column, Column]:
    """Return the maximum value in the preceding rows and the first non-null value in the following rows."""
    before = F.max("greatest").over(window.rowsBetween(Window.unboundedPreceding, -1))
    # An aggregate over the following rows would give the same result, but rescans them for every row.
    return before, F.expr("lead(least) IGNORE NULLS").over(window)


def _bucket_timeline(
    timeline: DataFrame, keys: Sequence[str], bucket_width: int
) -> DataFrame:
    """Split ``timeline`` into buckets, adding a boundary row at each end that summarises the buckets on that side."""
    timeline = timeline.withColumn("bucket", floor_to("at", bucket_width))
    buckets = timeline.groupBy(*keys, "bucket").agg(
        *build_aggregations({"greatest": F.max, "least": F.min})
    )
    # This window has one row per bucket, so it scales with the time range rather than the data volume.
    before, after = _neighbour_values(Window.partitionBy(*keys).orderBy("bucket"))
    boundary_ts = F.explode(
        F.array(F.col("bucket") - 1, F.col("bucket") + bucket_width)
    )
    boundary_rows = buckets.withColumns(
        {"greatest": before, "least": after}
    ).withColumn("at", boundary_ts)
    return timeline.unionByName(boundary_rows, allowMissingColumns=True)


def _min_max_aggs(value: str) -> list[Column]:
    return [F.max(value).alias("greatest"), F.min(value).alias("least")]


def _resolve_probes(timeline: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    is_probe = F.isnotnull("offset")
    before, after = _neighbour_values(
        Window.partitionBy(*partition_cols).orderBy("at", is_probe)
    )
    return timeline.withColumns({"before": before, "after": after}).filter(is_probe)


def look_up(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    offsets: Sequence[int] = (0,),
    *,
    value: str = "ts",
    units_per_ms: int = 1,
) -> DataFrame:
    """Look up events as of ``time + offset``, returning one row per offset and distinct key and ``time`` in ``rows``.

    ``before`` is the maximum ``value`` among the key's events at or before the lookup time, and ``after`` is the
    minimum among the next ones. By default these are the timestamps of the two surrounding events. Spark computes only
    the sides that are used.

    Args:
        events: rows with the keys and an integer timestamp ``ts``. Duplicate timestamps are allowed.
        units_per_ms: the resolution of all times and offsets, in units per millisecond.
    """
    probes = build_probes(rows, keys, time, offsets)
    cells = (
        with_cell(events, probes, keys, offsets, units_per_ms)
        .groupBy(*keys, "at")
        .agg(*_min_max_aggs(value))
    )
    timeline = _bucket_timeline(
        cells.unionByName(probes, allowMissingColumns=True), keys, DAY_MS * units_per_ms
    )
    return _resolve_probes(timeline, [*keys, "bucket"]).select(
        *keys, time, "offset", "before", "after"
    )


def look_up_in_day(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    offsets: Sequence[int] = (0,),
    *,
    skip_close: bool = False,
) -> DataFrame:
    """Look up event timestamps in milliseconds like ``look_up``, but only within the ``day`` of ``time``.

    With ``skip_close``, the last timestamp of each key and day is never matched and is returned as ``close_ts``.
    """
    day_keys = [*keys, "day"]
    probes = build_probes(rows, keys, time, offsets)
    dated = with_cell(events, probes, keys, offsets).withColumn("day", day_of_ms("ts"))
    cells = dated.groupBy(*day_keys, "at").agg(
        *_min_max_aggs("ts"), runner_up("ts", SECOND_MS).alias("runner_up")
    )
    timeline = cells.unionByName(
        probes.withColumn("day", day_of_ms(time)), allowMissingColumns=True
    )
    if skip_close:
        max_ts = F.col("greatest")
        close_ts = F.col("close_ts")
        max_before_close = F.when(max_ts < close_ts, max_ts).when(
            max_ts == close_ts, F.col("runner_up")
        )
        timeline = timeline.withColumn(
            "close_ts", F.max(max_ts).over(Window.partitionBy(*day_keys))
        )
        timeline = timeline.withColumns(
            {"greatest": max_before_close, "least": F.nullif(F.col("least"), close_ts)}
        )
    return _resolve_probes(timeline, day_keys).drop(
        "at", "greatest", "least", "runner_up"
    )


def with_lagged_values(
    rows: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    lags_ms: Sequence[int],
    max_age_ms: int,
) -> DataFrame:
    """Add the array ``lagged`` with the ``value`` as of each lag, or null where it is older than ``max_age_ms``.

    Use this for many lags over irregular timestamps. All lags share one sort, whereas ``look_up`` would create a probe
    per lag. ``series`` must have one row per key and ``ts``.
    """
    ts, at = F.col("ts"), F.col("at")
    target_buckets = F.sequence(
        floor_to(ts + min(lags_ms), HOUR_MS),
        ts + max(lags_ms) + max_age_ms,
        F.lit(HOUR_MS),
    )
    points = series.select(
        *keys, ts, value, ts.alias("at"), F.explode(target_buckets).alias("bucket")
    )
    probes = (
        rows.select(*keys, time)
        .distinct()
        .withColumns({"at": F.col(time), "bucket": floor_to(time, HOUR_MS)})
    )

    def value_at_lag(lag: int) -> Column:
        lag_window = (
            Window.partitionBy("bucket", *keys)
            .orderBy(at)
            .rangeBetween(Window.unboundedPreceding, -lag)
        )
        is_recent = F.max(ts).over(lag_window) >= at - lag - max_age_ms
        return F.when(is_recent, F.last(value, ignorenulls=True).over(lag_window))

    timeline = points.unionByName(probes, allowMissingColumns=True)
    lagged_values = timeline.select(
        *keys, time, F.array(*map(value_at_lag, lags_ms)).alias("lagged")
    )
    return join_key_aggregates(
        rows, lagged_values.filter(F.isnotnull(time)), [*keys, time]
    )
