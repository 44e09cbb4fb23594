"""Alternative exchange price baselines for swaps. Swaps without a baseline are retained with null values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.functions.aggregates import value_where, weighted_mean
from fillgauge.functions.columns import ColumnOrName
from fillgauge.functions.numeric import ratio
from fillgauge.functions.pricing import change_bps, improvement_bps
from fillgauge.functions.time import HOUR_MS, MINUTE_MS, distance_ms, epoch_ms
from fillgauge.operators.asof import look_up
from fillgauge.operators.band import nearer_ts
from fillgauge.operators.depth import with_fill_cost
from fillgauge.operators.points import (
    lookup_asof_prices,
    downsample_vwap_points,
    prefilter_ticks_by_spans,
    with_baseline_price,
)
from fillgauge.operators.spans import span_aggregate, span_time_weighted_mean
from fillgauge.plans.markets import MARKET_SWAP_KEY
from fillgauge.rules import CORRECTED, WETH_USDC
from fillgauge.schemas import SWAP_KEY
from fillgauge.scratch import materialize
from fillgauge.sources.swaps import (
    TOKENS,
    distinct_swaps,
    market_directions,
    market_swaps,
    valid_swaps,
)
from fillgauge.sources.tables import read_trading_tables
from fillgauge.sources.ticks import AMOUNTS, distinct_ticks, valid_ticks, tick_times

TWAP_MS = 5 * MINUTE_MS
MARKOUT_HORIZONS_MS = (10_000, MINUTE_MS, 5 * MINUTE_MS, HOUR_MS)


def _select_scored_columns(
    trades: DataFrame, *baseline_cols: ColumnOrName
) -> DataFrame:
    return trades.select(
        *MARKET_SWAP_KEY,
        "trade_ts",
        "trade_price",
        *baseline_cols,
        improvement_bps().alias("improvement_bps"),
    )


def _with_last_price(
    trades: DataFrame, ticks: DataFrame, keys: Sequence[str] = ("symbol",), **options
) -> DataFrame:
    return trades.join(
        lookup_asof_prices(trades, valid_ticks(ticks), keys, **options),
        [*keys, "trade_ts"],
        "left",
    )


def score_as_of(swaps: DataFrame, ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Score each swap against the latest price point at or before it, with no age limit."""
    age = distance_ms("trade_ts", "baseline_ts").alias("age_ms")
    return _select_scored_columns(
        _with_last_price(market_swaps(swaps, markets), ticks),
        "baseline_ts",
        "baseline_price",
        age,
    )


def score_taker_side(
    swaps: DataFrame,
    ticks: DataFrame,
    markets: DataFrame,
    window_ms: int = CORRECTED.tolerance_ms,
) -> DataFrame:
    """Score each swap against the latest same-side taker price less than ``window_ms`` before it."""
    # A taker who sells hits a resting buy order, which makes the buyer the maker.
    trades = market_swaps(swaps, markets).withColumn(
        "is_buyer_maker", F.col("side") == "sell"
    )
    matched = _with_last_price(
        trades, ticks, ["symbol", "is_buyer_maker"], max_age_ms=window_ms - 1
    )
    return _select_scored_columns(matched, "baseline_ts", "baseline_price")


def find_nearest_baselines(
    trades: DataFrame, ticks: DataFrame, window_ms: int = CORRECTED.tolerance_ms
) -> DataFrame:
    """Return the nearest price point less than ``window_ms`` away per symbol and ``trade_ts``, or nulls if none."""
    keys = ["symbol"]
    ticks = valid_ticks(ticks)
    nearby_ticks = prefilter_ticks_by_spans(ticks, trades, range(-window_ms, window_ms))
    nearest_ts = nearer_ts(F.col("before"), F.col("after"))
    baseline_ts = F.when(
        distance_ms("trade_ts", nearest_ts) < window_ms, nearest_ts
    ).alias("baseline_ts")
    matches = look_up(trades, tick_times(nearby_ticks, keys), keys, "trade_ts").select(
        *keys, "trade_ts", baseline_ts
    )
    return with_baseline_price(matches, ticks, keys)


def score_against_baselines(trades: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score the ``market_swaps`` rows whose symbol and timestamp appear in the ``find_nearest_baselines`` output."""
    return _select_scored_columns(
        trades.join(baselines, ["symbol", "trade_ts"]), "baseline_ts", "baseline_price"
    )


def score_nearest_within(
    trades: DataFrame, ticks: DataFrame, window_ms: int = CORRECTED.tolerance_ms
) -> DataFrame:
    """Score ``market_swaps`` against the nearest price point less than ``window_ms`` away, even across midnight."""
    return score_against_baselines(
        trades, find_nearest_baselines(trades, ticks, window_ms)
    )


def score_window_vwap(
    swaps: DataFrame,
    ticks: DataFrame,
    markets: DataFrame,
    window_ms: int = CORRECTED.tolerance_ms,
) -> DataFrame:
    """Score each swap against the VWAP of all ticks less than ``window_ms`` before or after it."""
    trades = market_swaps(swaps, markets)
    window = range(1 - window_ms, window_ms)
    nearby_ticks = distinct_ticks(
        prefilter_ticks_by_spans(valid_ticks(ticks), trades, window),
        "time_ms",
        *AMOUNTS,
    )
    events = nearby_ticks.withColumns({"ts": F.col("time_ms"), "tick_count": F.lit(1)})
    measures = dict.fromkeys(["tick_count", *AMOUNTS], F.sum)
    totals = span_aggregate(trades, events, ["symbol"], "trade_ts", window, measures)
    priced = totals.withColumns(
        {
            "tick_count": F.zeroifnull("tick_count"),
            "baseline_price": ratio("quote_qty", "qty"),
        }
    )
    return _select_scored_columns(
        priced, "tick_count", F.col("qty").alias("window_qty"), "baseline_price"
    )


def score_twap(
    swaps: DataFrame, ticks: DataFrame, markets: DataFrame, window_ms: int = TWAP_MS
) -> DataFrame:
    """Score each swap against the TWAP over the preceding ``window_ms``."""
    trades = market_swaps(swaps, markets)
    window = range(-window_ms, 0)
    price_points = materialize(
        downsample_vwap_points(valid_ticks(ticks), trades, window)
    )
    twaps = span_time_weighted_mean(
        trades, price_points, ["symbol"], "trade_ts", window, "price"
    )
    return _select_scored_columns(
        twaps.withColumnRenamed("time_mean", "baseline_price"),
        "covered_ms",
        "baseline_price",
    )


def score_size_matched(
    swaps: DataFrame, ticks: DataFrame, markets: DataFrame
) -> DataFrame:
    """Score each swap against the cost of filling its quantity from subsequent ticks on the same day."""
    fills = with_fill_cost(market_swaps(swaps, markets), valid_ticks(ticks))
    priced = fills.withColumn("baseline_price", ratio("cost", "base_units"))
    return _select_scored_columns(priced, "baseline_price", "ticks_used", "fill_ms")


def score_cross_rates(
    swaps: DataFrame, ticks: DataFrame, markets: DataFrame, via: str = WETH_USDC.quote
) -> DataFrame:
    """Score swaps of unlisted pairs against the cross rate of both tokens' latest prices, quoted in token ``via``."""
    # If several symbols list a token against ``via``, use the first in alphabetical order.
    symbols = (
        markets.filter(F.col("quote_token") == via)
        .groupBy("base_token")
        .agg(F.min("symbol").alias("symbol"))
    )
    cross_swaps = (
        valid_swaps(swaps)
        .filter(F.col("buy_token") != F.col("sell_token"))
        .join(market_directions(markets), TOKENS, "left_anti")
        .join(symbols.toDF("buy_token", "buy_symbol"), "buy_token")
        .join(symbols.toDF("sell_token", "sell_symbol"), "sell_token")
        .withColumns(
            {
                "trade_ts": epoch_ms("block_time"),
                "trade_rate": ratio("units_bought", "units_sold"),
            }
        )
    )
    trade_cols = [*TOKENS, "trade_ts", "trade_rate"]
    legs = distinct_swaps(
        cross_swaps, *trade_cols, "buy_symbol", "sell_symbol"
    ).withColumn("symbol", F.explode(F.array("buy_symbol", "sell_symbol")))

    def get_leg_price(symbol_col: str) -> Column:
        return value_where(F.col("symbol") == F.col(symbol_col), "baseline_price")

    return (
        _with_last_price(legs, ticks)
        .groupBy(*SWAP_KEY, *trade_cols)
        .agg(
            ratio(get_leg_price("sell_symbol"), get_leg_price("buy_symbol")).alias(
                "baseline_rate"
            ),
            F.when(
                F.count("baseline_ts") == 2, F.col("trade_ts") - F.min("baseline_ts")
            ).alias("age_ms"),
        )
        .withColumn("improvement_bps", change_bps("trade_rate", "baseline_rate"))
    )


def measure_markouts(
    swaps: DataFrame,
    ticks: DataFrame,
    markets: DataFrame,
    horizons_ms: Sequence[int] = MARKOUT_HORIZONS_MS,
) -> DataFrame:
    """Aggregate markouts (post-trade price moves in the trader's favour) by market, side and horizon."""
    horizon_prices = _with_last_price(
        market_swaps(swaps, markets), ticks, offsets=horizons_ms
    )
    price_change = F.when(
        F.col("baseline_ts") > F.col("trade_ts"),
        change_bps("baseline_price", "trade_price"),
    )
    markout = F.when(F.col("side") == "buy", price_change).otherwise(-price_change)
    return horizon_prices.groupBy(
        "symbol", "side", F.col("offset").alias("horizon_ms")
    ).agg(
        F.count("*").alias("swap_count"),
        F.count(markout).alias("marked"),
        F.avg(markout).alias("mean_bps"),
        weighted_mean(markout, "base_units").alias("weighted_bps"),
    )


def asof_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score swaps against the as-of exchange price. The lookup has no look-ahead and can cross midnight."""
    return score_as_of(*read_trading_tables(spark, data_dir))


def taker_side_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score swaps against same-side taker trades on the exchange, so that the baseline includes the spread."""
    return score_taker_side(*read_trading_tables(spark, data_dir))


def window_vwap_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score swaps against the VWAP of all ticks within ten seconds, to limit the effect of a single outlier."""
    return score_window_vwap(*read_trading_tables(spark, data_dir))


def twap_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score swaps against the exchange TWAP over the preceding five minutes."""
    return score_twap(*read_trading_tables(spark, data_dir))


def size_matched_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score swaps against an exchange fill of the same quantity, so that the baseline reflects trade size."""
    return score_size_matched(*read_trading_tables(spark, data_dir))


def cross_rate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score swaps of pairs not listed on the exchange against the cross rate of the two tokens' USDC markets."""
    return score_cross_rates(*read_trading_tables(spark, data_dir))


def post_trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price moves for or against traders from ten seconds to one hour after their swaps."""
    return measure_markouts(*read_trading_tables(spark, data_dir))
