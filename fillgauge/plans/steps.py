"""Each step of the daily job as a standalone query, from the upstream tables to the priced swaps.

Use these to inspect intermediate results when debugging a published metric. Date-dependent steps take the run's
logical time; the others cover all days.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillgauge import schemas
from fillgauge.functions import pricing, time
from fillgauge.operators import band
from fillgauge.operators.constraints import conform
from fillgauge.operators.points import vwap_intervals, vwap_points
from fillgauge.periods import DEFAULT_LOGICAL_TIME, Period
from fillgauge.plans.pair import pair_trades, score_pair
from fillgauge.rules import CLASSIC, WETH_USDC, Pair
from fillgauge.schemas import SWAP_KEY
from fillgauge.scratch import materialize
from fillgauge.sources.pages import (
    index_pages,
    latest_tick_versions_in_period,
    explode_page_ticks,
    parse_pages,
)
from fillgauge.sources.swaps import TOKENS, distinct_swaps, extract_swaps, matches_pair
from fillgauge.sources.tables import read_table, read_tables
from fillgauge.sources.ticks import pair_ticks

# The classic matching rules, without deduplication by timestamp or filtering by side.
_ALL_SWAPS_RULES = replace(CLASSIC, grain="swap", sides="both")


def _read_pair_pages(
    spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC
) -> DataFrame:
    return parse_pages(
        read_table(spark, data_dir, "tick_pages").filter(F.col("symbol") == pair.symbol)
    )


def filter_month_partitions(
    spark: SparkSession, data_dir: str, logical_time: datetime = DEFAULT_LOGICAL_TIME
) -> DataFrame:
    """Filter upstream swaps to the month partitions that a run must scan."""
    return read_table(spark, data_dir, "swaps").filter(
        Period.day_before(logical_time).holds_month("block_month")
    )


def filter_time_window(
    spark: SparkSession, data_dir: str, logical_time: datetime = DEFAULT_LOGICAL_TIME
) -> DataFrame:
    """Filter upstream swaps for all pairs to the run's load window."""
    return read_table(spark, data_dir, "swaps").filter(
        Period.day_before(logical_time).holds_time("block_time")
    )


def filter_pair(
    spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC
) -> DataFrame:
    """Filter upstream swaps to those matching the pair."""
    return read_table(spark, data_dir, "swaps").filter(matches_pair(pair))


def swap_extract(
    spark: SparkSession,
    data_dir: str,
    logical_time: datetime = DEFAULT_LOGICAL_TIME,
    pair: Pair = WETH_USDC,
) -> DataFrame:
    """Return the fills that a run extracts, before key validation."""
    return extract_swaps(
        read_table(spark, data_dir, "swaps"), Period.day_before(logical_time), pair
    )


def conform_schema(
    spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC
) -> DataFrame:
    """Cast the pair's fills to the raw table schema to show any precision lost on write."""
    return conform(
        extract_swaps(read_table(spark, data_dir, "swaps"), pair=pair),
        schemas.RAW_SWAPS,
    )


def month_trunc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count swaps by event month and partition month. Extracts can miss swaps stored in the wrong partition."""
    swaps = distinct_swaps(
        read_table(spark, data_dir, "swaps"), "block_time", "block_month"
    )
    by_month = swaps.groupBy(
        time.month_start("block_time").alias("true_month"), "block_month"
    )
    return by_month.agg(F.count("*").alias("swap_count"))


def epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each swap's time to epoch milliseconds, as used by the ticks and for lookups in the staging table."""
    swaps = distinct_swaps(read_table(spark, data_dir, "swaps"), "block_time")
    return swaps.withColumn("trade_ts", time.epoch_ms("block_time"))


def timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each swap's timestamp through the extract format, returning the formatted and parsed values."""
    swaps = distinct_swaps(read_table(spark, data_dir, "swaps"), "block_time")
    formatted = swaps.withColumn("written", time.format_time("block_time"))
    return formatted.withColumn("read_back", time.parse_time("written"))


def previous_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's load window: the last full day before its logical time, regardless of when it ran."""
    start_ms = time.midnight_ms(time.day_before("logical_time"))
    runs = read_table(spark, data_dir, "load_runs")
    return runs.select(
        "run_id",
        "logical_time",
        start_ms.alias("start_ms"),
        (start_ms + time.DAY_MS).alias("end_ms"),
    )


def filter_pages(
    spark: SparkSession,
    data_dir: str,
    logical_time: datetime = DEFAULT_LOGICAL_TIME,
    pair: Pair = WETH_USDC,
) -> DataFrame:
    """Return the pair's pages that overlap the run's load window."""
    page_index = index_pages(
        _read_pair_pages(spark, data_dir, pair), Period.day_before(logical_time)
    )
    return page_index.filter("needed").drop("symbol", "status", "needed")


def union_pages(
    spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC
) -> DataFrame:
    """Return the ticks from all of the pair's pages, including duplicates from overlapping pages."""
    return explode_page_ticks(_read_pair_pages(spark, data_dir, pair)).select(
        *schemas.RAW_TICKS
    )


def tick_ingest(
    spark: SparkSession,
    data_dir: str,
    logical_time: datetime = DEFAULT_LOGICAL_TIME,
    pair: Pair = WETH_USDC,
) -> DataFrame:
    """Return the ticks that a run ingests, each with its source page ID."""
    versions = materialize(explode_page_ticks(_read_pair_pages(spark, data_dir, pair)))
    return latest_tick_versions_in_period(
        versions, Period.day_before(logical_time)
    ).select(*schemas.RAW_TICKS, "page_id")


def filter_epoch_window(
    spark: SparkSession, data_dir: str, logical_time: datetime = DEFAULT_LOGICAL_TIME
) -> DataFrame:
    """Filter ticks for all symbols to the run's load window."""
    return read_table(spark, data_dir, "ticks").filter(
        Period.day_before(logical_time).holds_ms("time_ms")
    )


def project_columns(
    spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC
) -> DataFrame:
    """Project the pair's swaps to the columns that the transform uses."""
    return pair_trades(read_table(spark, data_dir, "swaps"), _ALL_SWAPS_RULES, pair)


def execution_price(
    spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC
) -> DataFrame:
    """Add the execution price, in quote tokens per base token, to the pair's swaps."""
    return project_columns(spark, data_dir, pair).withColumn(
        "trade_price", pricing.execution_price(pair)
    )


def vwap_per_ms(
    spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC
) -> DataFrame:
    """Return the pair's price points: the VWAP per millisecond."""
    return vwap_points(pair_ticks(read_table(spark, data_dir, "ticks"), pair)).select(
        "ts", "price"
    )


def price_intervals(
    spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC
) -> DataFrame:
    """Return the pair's price points with their validity intervals."""
    return vwap_intervals(
        pair_ticks(read_table(spark, data_dir, "ticks"), pair)
    ).select("ts", "price", "next_ts")


def band_join(spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC) -> DataFrame:
    """List the candidate price points once per swap timestamp, since swaps with the same timestamp share them."""
    trade_times = (
        project_columns(spark, data_dir, pair)
        .groupBy("trade_ts")
        .agg(F.count("*").alias("swap_count"))
    )
    return band.list_candidates(
        trade_times, price_intervals(spark, data_dir, pair), CLASSIC.tolerance_ms
    )


def time_distance(
    spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC
) -> DataFrame:
    """Add each candidate's time difference from the swap, which can exceed the tolerance."""
    return band_join(spark, data_dir, pair).withColumn(
        "diff_ms", time.distance_ms("trade_ts", "ts")
    )


def rank_candidates(
    spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC
) -> DataFrame:
    """Rank each timestamp's candidates, farthest first. There is at most one per millisecond of the band, plus one."""
    farthest_first = Window.partitionBy("trade_ts").orderBy(F.desc("diff_ms"), "ts")
    return time_distance(spark, data_dir, pair).withColumn(
        "place", F.row_number().over(farthest_first)
    )


def top1_per_timestamp(
    spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC
) -> DataFrame:
    """Return the top-ranked candidate per timestamp. ``match_price`` finds it without enumerating the others."""
    return (
        rank_candidates(spark, data_dir, pair).filter(F.col("place") == 1).drop("place")
    )


def match_price(
    spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC
) -> DataFrame:
    """Match each of the pair's swaps to its baseline price under the classic rules."""
    trades = project_columns(spark, data_dir, pair).select(*SWAP_KEY, "trade_ts")
    matched = band.match_prices(
        trades, pair_ticks(read_table(spark, data_dir, "ticks"), pair), CLASSIC
    )
    return matched.select(*trades.columns, "baseline_ts", "baseline_price")


def price_improvement(
    spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC
) -> DataFrame:
    """Compute improvement over the classic baseline for all the pair's swaps, including those excluded from staging."""
    scored = score_pair(
        *read_tables(spark, data_dir, "swaps", "ticks"), _ALL_SWAPS_RULES, pair
    )
    return scored.select(
        *SWAP_KEY, *TOKENS, "trade_price", "baseline_price", "price_improvement"
    )


def filter_side(
    spark: SparkSession, data_dir: str, pair: Pair = WETH_USDC
) -> DataFrame:
    """Return the source swap of each staging row: the first swap per timestamp, if it buys the base token."""
    return pair_trades(read_table(spark, data_dir, "swaps"), CLASSIC, pair)
