"""Baselines from multiple price sources, and quality metrics for those sources.

Quotes and swaps both have microsecond timestamps and are compared at that precision.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.functions.aggregates import value_where
from fillgauge.functions.numeric import as_double, clamp, middle_values
from fillgauge.functions.pricing import BASIS_POINTS, change_bps, improvement_bps
from fillgauge.functions.time import MICROS_PER_MS, MINUTE_MS, epoch_ms, floor_to
from fillgauge.operators.asof import look_up, with_lagged_values
from fillgauge.operators.keyed import last_per_key
from fillgauge.operators.points import lookup_asof_prices, vwap_points
from fillgauge.operators.skew import join_key_aggregates
from fillgauge.plans.markets import MARKET_SWAP_KEY
from fillgauge.scratch import materialize
from fillgauge.sources.quotes import QUOTE_ORDER, distinct_quotes, valid_quotes
from fillgauge.sources.swaps import market_swaps
from fillgauge.sources.tables import read_table, read_tables
from fillgauge.sources.ticks import valid_ticks

LAGS_MS = tuple(range(0, MINUTE_MS + 1, 5_000))

# Cap the error per quote to limit the influence of outliers.
ERROR_CAP_BPS = 100

_ERROR_FLOOR = 0.000001


def _trades_in_micros(swaps: DataFrame, markets: DataFrame) -> DataFrame:
    return market_swaps(swaps, markets, ["block_time"]).withColumn(
        "trade_us", F.unix_micros("block_time")
    )


def _asof_feed_prices(
    trade_times: DataFrame, feed_prices: DataFrame, max_age_us: int
) -> DataFrame:
    """Return each feed's as-of ``price`` per symbol and ``trade_us``, if it is at most ``max_age_us`` old."""
    quotes = valid_quotes(feed_prices).withColumn("ts", F.unix_micros("quoted_at"))
    # Look up each timestamp only in feeds that have a recent quote.
    bucket = floor_to("ts", max_age_us)
    active = quotes.select(
        "symbol", "feed", F.explode(F.array(bucket, bucket + max_age_us)).alias("slot")
    ).distinct()
    lookup_keys = trade_times.withColumn("slot", floor_to("trade_us", max_age_us)).join(
        active, ["symbol", "slot"]
    )
    events = quotes.withColumn("quote", F.struct("ts", "quote_id", "price"))
    matches = look_up(
        materialize(lookup_keys),
        events,
        ["symbol", "feed"],
        "trade_us",
        value="quote",
        units_per_ms=MICROS_PER_MS,
    )
    recent_matches = matches.filter(
        F.col("before.ts") >= F.col("trade_us") - max_age_us
    )
    return recent_matches.select(
        "symbol", "trade_us", as_double("before.price").alias("price")
    )


def score_feed_median(
    swaps: DataFrame,
    ticks: DataFrame,
    markets: DataFrame,
    feed_prices: DataFrame,
    max_age_ms: int = MINUTE_MS,
) -> DataFrame:
    """Score swaps against the median of the as-of exchange and feed prices that are at most ``max_age_ms`` old."""
    max_age_us = max_age_ms * MICROS_PER_MS
    trades = _trades_in_micros(swaps, markets)
    trade_times = materialize(
        trades.select("symbol", "trade_ts", "trade_us").distinct()
    )

    asof_prices = lookup_asof_prices(
        trade_times, valid_ticks(ticks), ["symbol"], max_age_ms=max_age_ms
    )
    is_recent = F.col("baseline_ts") * MICROS_PER_MS >= F.col("trade_us") - max_age_us
    exchange_prices = trade_times.join(asof_prices, ["symbol", "trade_ts"]).select(
        "symbol", "trade_us", F.when(is_recent, F.col("baseline_price")).alias("price")
    )
    source_prices = _asof_feed_prices(trade_times, feed_prices, max_age_us).unionByName(
        exchange_prices
    )
    price = F.col("price")
    # The collected list stays small because each group has at most one price per source.
    lower_median, upper_median = middle_values(F.sort_array(F.collect_list(price)))
    consensus = source_prices.groupBy("symbol", "trade_us").agg(
        F.count(price).alias("sources"),
        F.min(price).alias("low_price"),
        F.max(price).alias("high_price"),
        ((lower_median + upper_median) / 2).alias("baseline_price"),
    )
    return join_key_aggregates(trades, consensus, ["symbol", "trade_us"]).select(
        *MARKET_SWAP_KEY,
        "trade_price",
        "sources",
        "low_price",
        "high_price",
        "baseline_price",
        improvement_bps().alias("improvement_bps"),
    )


def compare_known_prices(
    swaps: DataFrame, markets: DataFrame, feed_prices: DataFrame
) -> DataFrame:
    """Compare the latest quote known at the time of each swap with the latest one including late arrivals.

    Both are as-of lookups that take the running maximum in quote order. In the ``final`` view a quote is effective
    from ``quoted_at``; in the point-in-time ``known`` view, from the later of ``quoted_at`` and ``received_at``.
    """
    views = F.explode(F.lit(["known", "final"]))
    is_known = F.col("view") == "known"
    effective_from = F.when(is_known, F.greatest("quoted_at", "received_at")).otherwise(
        F.col("quoted_at")
    )
    events = valid_quotes(feed_prices).withColumn("view", views)
    events = events.withColumns(
        {"ts": F.unix_micros(effective_from), "quote": F.struct(*QUOTE_ORDER, "price")}
    )
    trades = _trades_in_micros(swaps, markets)
    lookup_keys = (
        trades.select("symbol", "trade_us").distinct().withColumn("view", views)
    )
    matches = look_up(
        lookup_keys,
        events,
        ["symbol", "view"],
        "trade_us",
        value="quote",
        units_per_ms=MICROS_PER_MS,
    )
    pivoted_quotes = matches.groupBy("symbol", "trade_us").agg(
        value_where(is_known, "before").alias("known"),
        value_where(~is_known, "before").alias("final"),
    )
    return join_key_aggregates(trades, pivoted_quotes, ["symbol", "trade_us"]).select(
        *MARKET_SWAP_KEY,
        F.col("known.quote_id").alias("known_quote_id"),
        F.col("known.price").alias("known_price"),
        F.col("final.quote_id").alias("final_quote_id"),
        F.col("final.price").alias("final_price"),
        (~F.col("known.quote_id").eqNullSafe(F.col("final.quote_id"))).alias("revised"),
    )


def profile_lags(
    feed_prices: DataFrame,
    ticks: DataFrame,
    lags_ms: Sequence[int] = LAGS_MS,
    window_ms: int = 10_000,
) -> DataFrame:
    """Compute each feed's mean error against lagged exchange prices. The lowest-error lag estimates its latency."""
    quotes = distinct_quotes(feed_prices).select(
        "feed",
        "symbol",
        epoch_ms("quoted_at").alias("quote_ts"),
        as_double("price").alias("quoted"),
    )
    points = vwap_points(valid_ticks(ticks))
    lagged = with_lagged_values(
        quotes,
        points,
        ["symbol"],
        "quote_ts",
        "price",
        lags_ms,
        max_age_ms=window_ms - 1,
    )
    price_pairs = lagged.select(
        "feed", "quoted", F.posexplode("lagged").alias("index", "traded")
    )
    error = clamp(F.abs(change_bps("quoted", "traded")), 0, ERROR_CAP_BPS)
    lag = F.lit(list(lags_ms)).cast("array<bigint>")[F.col("index")]
    return price_pairs.groupBy("feed", lag.alias("lag_ms")).agg(
        F.count("traded").alias("pairs"), F.avg(error).alias("mean_error_bps")
    )


def _feed_errors(buckets: DataFrame, weights: Column) -> DataFrame:
    """Compute each feed's mean absolute error against the per-bucket weighted consensus. Weights default to 1."""

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    weighted_buckets = buckets.withColumn("weights", weights)
    feed_weights = F.transform(
        "offers.feed", lambda feed: F.coalesce(F.col("weights")[feed], F.lit(1.0))
    )
    consensus = sum_array(
        F.zip_with(feed_weights, "offers.value", lambda w, x: w * x)
    ) / sum_array(feed_weights)
    log_prices = weighted_buckets.withColumn("consensus", consensus).select(
        "consensus", F.inline("offers")
    )
    capped_error = F.least(
        F.abs(F.col("value") - F.col("consensus")), F.lit(ERROR_CAP_BPS / BASIS_POINTS)
    )
    return log_prices.groupBy("feed").agg(
        F.count("*").alias("cells"), F.avg(capped_error).alias("error")
    )


def compute_feed_weights(
    feed_prices: DataFrame, iterations: int = 10, min_feeds: int = 3
) -> DataFrame:
    """Iteratively reweight each feed by its inverse error against the weighted consensus of all feeds.

    Feeds are compared on their log closing price in each (symbol, minute) bucket with at least ``min_feeds`` feeds.
    Each bucket is stored as one row, so an iteration shuffles only one partial aggregate per feed and task.
    """
    bucket_key = ["symbol", "minute_ms"]
    quotes = valid_quotes(feed_prices).drop("received_at")
    closes = last_per_key(
        quotes.withColumn("minute_ms", floor_to(epoch_ms("quoted_at"), MINUTE_MS)),
        [*bucket_key, "feed"],
        QUOTE_ORDER,
    )
    log_prices = F.collect_list(F.struct("feed", F.log("price").alias("value"))).alias(
        "offers"
    )
    buckets = materialize(
        closes.groupBy(*bucket_key)
        .agg(log_prices)
        .filter(F.size("offers") >= min_feeds)
        .select("offers")
    )

    # The consensus does not depend on the scale of the weights, so normalise them only at the end.
    weight = 1 / (F.col("error") + _ERROR_FLOOR)
    weights = F.create_map().cast("map<string,double>")
    for _ in range(iterations):
        feed_errors = materialize(_feed_errors(buckets, weights))
        weights = feed_errors.agg(
            F.map_from_entries(F.collect_list(F.struct("feed", weight)))
        ).scalar()
    return feed_errors.select(
        "feed",
        "cells",
        (BASIS_POINTS * F.col("error")).alias("error_bps"),
        (weight / feed_errors.agg(F.sum(weight)).scalar()).alias("weight"),
    )


def multi_feed_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score swaps against the median price of the exchange and all feeds, which is robust to a single bad source."""
    return score_feed_median(
        *read_tables(spark, data_dir, "swaps", "ticks", "markets", "feed_prices")
    )


def known_price_at_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each swap's point-in-time feed price with the final price after late and revised quotes."""
    return compare_known_prices(
        *read_tables(spark, data_dir, "swaps", "markets", "feed_prices")
    )


def feed_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's lag relative to the exchange."""
    return profile_lags(*read_tables(spark, data_dir, "feed_prices", "ticks"))


def feed_reliability_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a reliability weight for each feed without using exchange data."""
    return compute_feed_weights(read_table(spark, data_dir, "feed_prices"))
