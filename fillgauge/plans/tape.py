"""Time series and data quality checks for the exchange's tick data (the tape)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.functions.numeric import amount_or_zero, ratio
from fillgauge.functions.time import (
    MICROS_PER_MS,
    MINUTE_MS,
    day_label,
    day_of_ms,
    floor_to,
)
from fillgauge.operators.asof import look_up
from fillgauge.operators.ids import find_missing_id_ranges
from fillgauge.operators.keyed import join_old_and_new
from fillgauge.operators.narrowing import prefilter_by_keys
from fillgauge.operators.points import (
    BUCKET_KEY,
    aggregate_by_bucket,
    tick_totals,
    vwap_intervals,
)
from fillgauge.operators.spikes import find_spikes
from fillgauge.operators.successors import with_next_value
from fillgauge.periods import DEFAULT_LOGICAL_TIME, Period
from fillgauge.schemas import TICK_KEY, TICK_VALUES
from fillgauge.scratch import materialize
from fillgauge.sources.pages import (
    PAGE_SIZE,
    index_pages,
    latest_tick_versions,
    explode_page_ticks,
    parse_pages,
)
from fillgauge.sources.swaps import distinct_swaps, with_market
from fillgauge.sources.tables import read_table, read_tables, read_trading_tables
from fillgauge.sources.ticks import (
    AMOUNTS,
    distinct_ticks,
    priced_ticks,
    valid_ticks,
    tick_sort_key,
    timestamped_ticks,
)

BAR_MS = 5 * MINUTE_MS
SILENCE_MS = 10 * MINUTE_MS


def _aggregate_bars(distinct: DataFrame) -> DataFrame:
    return (
        distinct.withColumn("position", tick_sort_key())
        .groupBy(*BUCKET_KEY)
        .agg(
            F.min_by("price", "position").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", "position").alias("close_price"),
            *tick_totals(),
        )
    )


def build_forward_filled_bars(ticks: DataFrame, bar_ms: int = BAR_MS) -> DataFrame:
    """Build OHLC bars from each symbol's first tick to its last, forward-filling empty bars with the previous close."""
    clean_ticks = valid_ticks(priced_ticks(ticks))
    sparse_bars = aggregate_by_bucket(
        clean_ticks, ["price", *AMOUNTS], _aggregate_bars, bar_ms
    ).withColumnRenamed("bucket", "start")
    bar_starts = F.sequence(
        "start", F.coalesce(F.col("next_start") - bar_ms, "start"), F.lit(bar_ms)
    )
    bars = with_next_value(sparse_bars, ["symbol"], "start").withColumn(
        "bar_ms", F.explode(bar_starts)
    )

    def null_if_filled(name: str) -> Column:
        return F.when(F.col("bar_ms") == F.col("start"), F.col(name))

    return bars.select(
        "symbol",
        "bar_ms",
        *(
            F.coalesce(null_if_filled(name), "close_price").alias(name)
            for name in ("open_price", "high_price", "low_price")
        ),
        "close_price",
        F.zeroifnull(null_if_filled("tick_count")).alias("tick_count"),
        amount_or_zero(null_if_filled("qty")).alias("qty"),
        ratio(null_if_filled("quote_qty"), "qty").alias("vwap"),
    )


def find_id_gaps(ticks: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Find missing tick ID ranges per symbol, with the surrounding timestamps and the page count needed to backfill."""
    previous_id = F.col("below")
    next_id = F.col("above")
    missing_count = next_id - previous_id - 1
    gap_bounds = materialize(
        find_missing_id_ranges(ticks, ["symbol"], "tick_id").withColumn(
            "tick_id", F.explode(F.array(previous_id, next_id))
        )
    )
    tick_times = distinct_ticks(
        prefilter_by_keys(ticks, gap_bounds.select(*TICK_KEY)), "time_ms"
    )
    return (
        gap_bounds.join(tick_times, TICK_KEY)
        .groupBy("symbol", previous_id, next_id)
        .agg(
            (previous_id + 1).alias("first_missing"),
            (next_id - 1).alias("last_missing"),
            missing_count.alias("missing_count"),
            (F.call_function("div", missing_count - 1, F.lit(page_size)) + 1).alias(
                "pages_needed"
            ),
            F.min_by("time_ms", "tick_id").alias("before_ms"),
            F.max_by("time_ms", "tick_id").alias("after_ms"),
        )
        .drop("below", "above")
    )


def find_silences(ticks: DataFrame, threshold_ms: int = SILENCE_MS) -> DataFrame:
    """Return ``start_ms`` and ``end_ms`` for each gap longer than ``threshold_ms`` between a symbol's ticks.

    Such a gap cannot fit within a time bucket of that width, so only each bucket's first and last timestamps need to be
    shuffled.
    """
    buckets = (
        timestamped_ticks(ticks)
        .groupBy("symbol", floor_to("time_ms", threshold_ms).alias("slot"))
        .agg(F.min("time_ms").alias("first_ms"), F.max("time_ms").alias("start_ms"))
    )
    gaps = with_next_value(buckets, ["symbol"], "first_ms").withColumnRenamed(
        "next_first_ms", "end_ms"
    )
    return gaps.filter(F.col("end_ms") - F.col("start_ms") > threshold_ms).select(
        "symbol", "start_ms", "end_ms"
    )


def count_swaps_in_silences(
    swaps: DataFrame, ticks: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return each ``find_silences`` gap with the count and USD value of that market's swaps strictly inside it."""
    gaps = materialize(find_silences(ticks))
    swaps_with_market = with_market(swaps.filter(F.isnotnull("block_time")), markets)
    swap_totals = materialize(
        distinct_swaps(swaps_with_market, "symbol", "block_time", "usd_value")
        .groupBy("symbol", F.unix_micros("block_time").alias("swap_us"))
        .agg(F.count("*").alias("swap_count"), F.sum("usd_value").alias("usd_value"))
    )
    gap_starts = gaps.withColumns(
        {
            "ts": F.col("start_ms") * MICROS_PER_MS + 1,
            "silence": F.struct("start_ms", "end_ms"),
        }
    )
    asof_matches = look_up(
        swap_totals,
        gap_starts,
        ["symbol"],
        "swap_us",
        value="silence",
        units_per_ms=MICROS_PER_MS,
    )
    totals_by_gap = (
        asof_matches.filter(F.col("swap_us") < F.col("before.end_ms") * MICROS_PER_MS)
        .join(swap_totals, ["symbol", "swap_us"])
        .groupBy("symbol", F.col("before.start_ms").alias("start_ms"))
        .agg(
            F.sum("swap_count").alias("swap_count"),
            F.sum("usd_value").alias("usd_value"),
        )
    )
    return gaps.join(totals_by_gap, ["symbol", "start_ms"], "left").fillna(
        0, ["swap_count"]
    )


def reconcile_pages(ticks: DataFrame, pages: DataFrame) -> DataFrame:
    """Count, per symbol and day, the stored and landed ticks that match, differ or exist in only one source."""
    stored = ticks.join(
        materialize(pages.select("symbol").distinct()), "symbol", "left_semi"
    )
    landed = latest_tick_versions(explode_page_ticks(parse_pages(pages)))
    compared = join_old_and_new(
        distinct_ticks(stored, *TICK_VALUES), landed, TICK_KEY, list(TICK_VALUES)
    )
    day = day_label(day_of_ms(F.coalesce("new.time_ms", "old.time_ms")))
    return compared.groupBy("symbol", day.alias("day")).agg(
        F.count_if(F.col("old") == F.col("new")).alias("equal_count"),
        F.count_if(F.col("old") != F.col("new")).alias("different_count"),
        F.count_if(F.isnull("old")).alias("only_pages"),
        F.count_if(F.isnull("new")).alias("only_stored"),
    )


def vwap_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full tick history as a step function of volume-weighted prices."""
    return vwap_intervals(read_table(spark, data_dir, "ticks")).withColumnRenamed(
        "price", "vwap"
    )


def price_bars_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forward-filled five-minute OHLC bars for charting and time series analysis."""
    return build_forward_filled_bars(read_table(spark, data_dir, "ticks"))


def tick_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranges of missing tick IDs to backfill."""
    return find_id_gaps(read_table(spark, data_dir, "ticks"))


def tape_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of over ten minutes between ticks, with totals for the swaps they left with stale baselines."""
    return count_swaps_in_silences(*read_trading_tables(spark, data_dir))


def tick_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier ticks, which would distort a baseline taken from a single price point."""
    return find_spikes(read_table(spark, data_dir, "ticks"))


def page_tape_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored ticks with the landed pages."""
    return reconcile_pages(*read_tables(spark, data_dir, "ticks", "tick_pages"))


def tick_page_index(
    spark: SparkSession, data_dir: str, logical_time: datetime = DEFAULT_LOGICAL_TIME
) -> DataFrame:
    """Index the landed pages, flagging those required by the run at ``logical_time``."""
    return index_pages(
        parse_pages(read_table(spark, data_dir, "tick_pages")),
        Period.day_before(logical_time),
    )
