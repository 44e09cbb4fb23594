"""Aggregate ticks into price points, which model the exchange price as a step function of time.

Pricing every point shuffles all ticks, because they must be deduplicated before amounts are summed. Most jobs need only
the few points near their swaps. Those jobs first select from ``tick_times``, which is unaffected by duplicates and can
be reduced map-side, and then price only the selected points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillgauge.functions.numeric import ratio
from fillgauge.functions.time import DAY_MS, MINUTE_MS, floor_to
from fillgauge.operators.asof import look_up
from fillgauge.operators.narrowing import prefilter_by_keys
from fillgauge.operators.ordered import drop_adjacent_duplicates
from fillgauge.operators.skew import Transform, apply_with_skew_handling
from fillgauge.operators.spans import prefilter_by_spans, downsample_steps
from fillgauge.schemas import TICK_KEY
from fillgauge.scratch import materialize
from fillgauge.sources.ticks import AMOUNTS, tick_times, timestamped_ticks

BUCKET_MS = 30 * MINUTE_MS

# The columns that ``aggregate_by_bucket`` partitions ticks by.
BUCKET_KEY = ["bucket", "symbol"]


def tick_totals() -> list[Column]:
    """Return aggregate expressions for the count and exact amount totals of deduplicated ticks."""
    return [
        F.count("*").alias("tick_count"),
        *(F.sum(name).alias(name) for name in AMOUNTS),
    ]


def aggregate_by_bucket(
    ticks: DataFrame,
    columns: Sequence[str],
    aggregate: Transform,
    bucket_ms: int = BUCKET_MS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``aggregate`` to deduplicated, timestamped ticks, with their ``columns`` and ``bucket`` start time.

    ``aggregate`` must start with an aggregation and include ``BUCKET_KEY`` in every grouping, window and join key.
    Non-skewed buckets are then shuffled only once and deduplicated during the sort. Hot buckets are spread across all
    tasks. Detecting them costs a scan of the ticks, unless ``sizes`` provides each bucket's ``count``.
    """
    order_by = ["time_ms", "tick_id"]
    return apply_with_skew_handling(
        timestamped_ticks(ticks).select(
            *TICK_KEY,
            "time_ms",
            *columns,
            floor_to("time_ms", bucket_ms).alias("bucket")
        ),
        BUCKET_KEY,
        hot=lambda bucketed: aggregate(bucketed.distinct()),
        ordinary=lambda bucketed: aggregate(
            drop_adjacent_duplicates(bucketed, BUCKET_KEY, order_by, "tick_id")
        ),
        sizes=sizes,
    )


def _aggregate_points(
    distinct: DataFrame, keys: Sequence[str] = BUCKET_KEY
) -> DataFrame:
    points = distinct.groupBy(*keys, F.col("time_ms").alias("ts")).agg(*tick_totals())
    return points.withColumn("price", ratio("quote_qty", "qty"))


def vwap_points(ticks: DataFrame) -> DataFrame:
    """Return one row per symbol and millisecond ``ts``, with its ``tick_totals`` and volume-weighted ``price``."""
    return aggregate_by_bucket(ticks, AMOUNTS, _aggregate_points).drop("bucket")


def vwap_intervals(ticks: DataFrame) -> DataFrame:
    """Return ``vwap_points`` with ``next_ts``, the time of the symbol's next point (null for a day's last point)."""
    buckets = (
        timestamped_ticks(ticks)
        .withColumn("bucket", floor_to("time_ms", BUCKET_MS))
        .groupBy(*BUCKET_KEY)
    )
    sizes = materialize(
        buckets.agg(F.count("*").alias("count"), F.min("time_ms").alias("opening"))
    )
    day_window = Window.partitionBy("symbol", floor_to("bucket", DAY_MS)).orderBy(
        "bucket"
    )
    next_openings = sizes.select(
        *BUCKET_KEY, F.lead("opening").over(day_window).alias("next_opening")
    )
    next_ts = F.coalesce(
        F.lead("ts").over(Window.partitionBy(*BUCKET_KEY).orderBy("ts")), "next_opening"
    )

    def build_intervals(distinct: DataFrame) -> DataFrame:
        return (
            _aggregate_points(distinct)
            .join(next_openings, BUCKET_KEY, "left")
            .withColumn("next_ts", next_ts)
        )

    return aggregate_by_bucket(ticks, AMOUNTS, build_intervals, sizes=sizes).drop(
        "bucket", "next_opening"
    )


def downsample_vwap_points(
    ticks: DataFrame, trades: DataFrame, span: range
) -> DataFrame:
    """Return ``vwap_points``, downsampled while preserving the time-weighted mean over each trade's ``span``."""

    def downsample(distinct: DataFrame) -> DataFrame:
        return downsample_steps(
            _aggregate_points(distinct),
            trades,
            ["symbol"],
            "trade_ts",
            span,
            "price",
            BUCKET_KEY,
        )

    return aggregate_by_bucket(ticks, AMOUNTS, downsample)


def vwap_points_single_pass(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``vwap_points`` in one pass, for ticks too expensive to select twice. ``keys`` must separate symbols."""
    return _aggregate_points(
        ticks.select(*keys, "tick_id", "time_ms", *AMOUNTS).distinct(), keys
    )


def prefilter_ticks_by_spans(
    ticks: DataFrame, trades: DataFrame, span: range
) -> DataFrame:
    """Return a superset of the ticks within the ``span`` of any trade with the same symbol."""
    trade_times = trades.select("symbol", F.col("trade_ts").alias("ts")).distinct()
    return prefilter_by_spans(ticks, "time_ms", trade_times, span)


def with_baseline_price(
    df: DataFrame, ticks: DataFrame, keys: Sequence[str], fail_on_zero: bool = False
) -> DataFrame:
    """Add ``baseline_price``, the price of the point at each row's ``baseline_ts``. Other points are not computed."""
    df = materialize(df)
    candidate_ticks = prefilter_by_keys(
        ticks, df.select(*keys, F.col("baseline_ts").alias("time_ms"))
    )
    points = vwap_points_single_pass(candidate_ticks, keys).withColumnRenamed(
        "ts", "baseline_ts"
    )
    price = ratio("quote_qty", "qty", fail_on_zero).alias("baseline_price")
    return df.join(points, [*keys, "baseline_ts"], "left").select(*df.columns, price)


def lookup_asof_prices(
    trades: DataFrame,
    ticks: DataFrame,
    keys: Sequence[str],
    offsets: Sequence[int] = (0,),
    max_age_ms: int | None = None,
) -> DataFrame:
    """Return the as-of ``baseline_ts`` and ``baseline_price`` for each distinct key, ``trade_ts`` and ``offset``."""
    matches = look_up(trades, tick_times(ticks, keys), keys, "trade_ts", offsets)
    asof_ts = F.col("before")
    if max_age_ms is not None:
        asof_ts = F.when(
            F.col("trade_ts") + F.col("offset") - asof_ts <= max_age_ms, asof_ts
        )
    return with_baseline_price(
        matches.select(*keys, "trade_ts", "offset", asof_ts.alias("baseline_ts")),
        ticks,
        keys,
    )
