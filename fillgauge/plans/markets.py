"""Score the swaps of every listed market and measure the quality of their baseline matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.functions.aggregates import weighted_mean
from fillgauge.functions.numeric import ratio
from fillgauge.functions.pricing import improvement_bps, price_improvement
from fillgauge.functions.time import day_of_ms, distance_ms
from fillgauge.operators.band import (
    CandidateMatcher,
    match_prices,
    nearest_candidate_ts,
)
from fillgauge.operators.points import (
    vwap_points_single_pass,
    prefilter_ticks_by_spans,
    with_baseline_price,
)
from fillgauge.operators.skew import join_key_aggregates
from fillgauge.operators.spans import span_aggregate
from fillgauge.rules import CORRECTED, Rules
from fillgauge.schemas import AMOUNT_TYPE, SWAP_KEY
from fillgauge.scratch import materialize
from fillgauge.sources.swaps import market_swaps
from fillgauge.sources.tables import read_trading_tables
from fillgauge.sources.ticks import valid_ticks, tick_times

MARKET_SWAP_KEY = ["symbol", *SWAP_KEY]

SCORED_SCHEMA = {
    "symbol": "string",
    "tx_hash": "string",
    "order_uid": "string",
    "trade_ts": "bigint",
    "side": "string",
    "base_units": AMOUNT_TYPE,
    "quote_units": AMOUNT_TYPE,
    "trade_price": "double",
    "baseline_ts": "bigint",
    "baseline_price": "double",
    "diff_ms": "bigint",
    "price_improvement": "double",
    "improvement_bps": "double",
}

TOLERANCES_MS = (1_000, 5_000, 10_000, 30_000, 60_000)


def is_matched() -> Column:
    return F.isnotnull("baseline_ts")


def is_fresh() -> Column:
    """Check whether the baseline timestamp is within the tolerance. A gap in the tick data can leave it hours old."""
    return F.col("diff_ms") <= CORRECTED.tolerance_ms


def score_market_swaps(
    trades: DataFrame, ticks: DataFrame, rules: Rules = CORRECTED
) -> DataFrame:
    """Match each ``market_swaps`` row to a baseline from the valid ``ticks`` and compute its price improvement."""
    scored = match_prices(trades, valid_ticks(ticks), rules, ["symbol"]).withColumns(
        {"price_improvement": price_improvement(), "improvement_bps": improvement_bps()}
    )
    return scored.select(
        *SCORED_SCHEMA, *(name for name in trades.columns if name not in SCORED_SCHEMA)
    )


def score_markets(
    swaps: DataFrame,
    ticks: DataFrame,
    markets: DataFrame,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Score every market's valid swaps, returning the ``SCORED_SCHEMA`` columns and then the swaps' ``extra_cols``."""
    return score_market_swaps(market_swaps(swaps, markets, extra_cols), ticks)


def compare_tolerances(
    swaps: DataFrame,
    ticks: DataFrame,
    markets: DataFrame,
    tolerances_ms: Sequence[int] = TOLERANCES_MS,
) -> DataFrame:
    """Compute match rate and improvement per market and tolerance, looking up adjacent price points only once."""
    trades = market_swaps(swaps, markets)
    ticks = valid_ticks(ticks)
    tolerance = F.col("tolerance_ms")
    matches = (
        CandidateMatcher(ticks, CORRECTED.last_point, ["symbol"])
        .around(trades)
        .withColumn(
            "tolerance_ms", F.explode(F.lit(list(tolerances_ms)).cast("array<bigint>"))
        )
        .select(
            "symbol",
            "trade_ts",
            tolerance,
            nearest_candidate_ts(tolerance).alias("baseline_ts"),
        )
        .withColumn("diff_ms", distance_ms("trade_ts", "baseline_ts"))
    )
    scored = trades.join(
        with_baseline_price(matches, ticks, ["symbol"]), ["symbol", "trade_ts"], "left"
    )
    within_tolerance = F.col("diff_ms") < tolerance
    return scored.groupBy("symbol", tolerance).agg(
        F.count("*").alias("swap_count"),
        F.count_if(is_matched()).alias("matched"),
        F.count_if(within_tolerance).alias("close_count"),
        F.avg("diff_ms").alias("mean_diff_ms"),
        weighted_mean(improvement_bps(), "base_units").alias("weighted_bps"),
        weighted_mean(F.when(within_tolerance, improvement_bps()), "base_units").alias(
            "close_bps"
        ),
    )


def measure_coverage(
    swaps: DataFrame, ticks: DataFrame, markets: DataFrame
) -> DataFrame:
    """Report price point counts, swap counts and baseline age per market and day, from the first swap to the last."""
    match_stats = materialize(
        score_markets(swaps, ticks, markets)
        .groupBy("symbol", day_of_ms("trade_ts").alias("day"))
        .agg(
            F.count("*").alias("swap_count"),
            F.count_if(is_fresh()).alias("fresh"),
            F.count_if(~is_fresh()).alias("stale"),
            F.count_if(~is_matched()).alias("unmatched"),
            F.max("diff_ms").alias("max_diff_ms"),
        )
    )
    timestamps = tick_times(valid_ticks(ticks), ["symbol"]).distinct()
    point_counts = timestamps.groupBy("symbol", day_of_ms("ts").alias("day")).agg(
        F.count("*").alias("point_count")
    )
    days = match_stats.agg(F.sequence(F.min("day"), F.max("day"))).scalar()
    date_spine = markets.select("symbol", F.explode(days).alias("day"))
    coverage = date_spine.join(point_counts, ["symbol", "day"], "left").join(
        match_stats, ["symbol", "day"], "left"
    )
    return coverage.fillna(
        0, ["point_count", "swap_count", "fresh", "stale", "unmatched"]
    )


def summarise_candidates(
    swaps: DataFrame,
    ticks: DataFrame,
    markets: DataFrame,
    tolerance_ms: int = CORRECTED.tolerance_ms,
) -> DataFrame:
    """Summarise the count, timestamps and prices of each swap's candidates, excluding each day's last price point.

    Candidates are the points inside the tolerance band, plus the preceding point whose interval overlaps the band.
    """
    trades = market_swaps(swaps, markets)
    ticks = valid_ticks(ticks)
    band = range(1 - tolerance_ms, tolerance_ms)

    preceding_ts = F.when(
        F.col("first_ts") < F.col("trade_ts") + band.start, F.col("first_ts")
    )
    ranges = (
        CandidateMatcher(ticks, "never", ["symbol"])
        .runs(trades, tolerance_ms)
        .withColumn("baseline_ts", preceding_ts)
    )
    ranges = materialize(with_baseline_price(ranges, ticks, ["symbol"]))

    price = F.col("price")
    preceding_price = F.col("baseline_price")
    closes = ranges.select("symbol", F.col("close_ts").alias("ts")).distinct()
    points = vwap_points_single_pass(
        prefilter_ticks_by_spans(ticks, ranges, band), ["symbol"]
    ).join(closes, closes.columns, "left_anti")
    summaries = span_aggregate(
        ranges,
        points.withColumns(
            {"day": day_of_ms("ts"), "number": F.lit(1), "low": price, "high": price}
        ),
        ["symbol", "day"],
        "trade_ts",
        band,
        {"number": F.sum, "price": F.sum, "low": F.min, "high": F.max},
    )
    candidate_count = F.zeroifnull("number") + preceding_price.isNotNull().cast(
        "bigint"
    )
    return join_key_aggregates(trades, summaries, ["symbol", "trade_ts"]).select(
        *MARKET_SWAP_KEY,
        "trade_ts",
        candidate_count.alias("candidates"),
        "first_ts",
        "last_ts",
        F.least("low", preceding_price).alias("low_price"),
        F.greatest("high", preceding_price).alias("high_price"),
        ratio(
            F.zeroifnull(price) + F.zeroifnull(preceding_price), candidate_count
        ).alias("mean_price"),
    )


def market_improvements(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Score swaps in all listed markets against the nearest exchange price, as input for reports and models."""
    return score_markets(*read_trading_tables(spark, data_dir), extra_cols)


def tolerance_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how match rate and measured improvement depend on the matching tolerance."""
    return compare_tolerances(*read_trading_tables(spark, data_dir))


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report swap and tick data coverage and baseline freshness for every market and day."""
    return measure_coverage(*read_trading_tables(spark, data_dir))


def band_candidate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each swap's candidate price range, which shows its sensitivity to the choice of baseline."""
    return summarise_candidates(*read_trading_tables(spark, data_dir))
