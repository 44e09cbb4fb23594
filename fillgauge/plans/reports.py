"""Execution quality reports. Throughout this module, ``scored`` is the output of ``score_markets``."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillgauge.functions.aggregates import share, weighted_mean
from fillgauge.functions.numeric import amount_or_zero, as_double, ratio
from fillgauge.functions.pricing import BASIS_POINTS, improvement_bps
from fillgauge.functions.time import HOUR_MS, MINUTE_MS, day_of_ms, floor_to
from fillgauge.operators.medians import compute_sliced_medians
from fillgauge.operators.ordered import assign_sorted_slices, with_global_position
from fillgauge.operators.skew import join_key_aggregates
from fillgauge.plans.markets import is_fresh, is_matched, market_improvements
from fillgauge.schemas import SWAP_KEY
from fillgauge.scratch import materialize
from fillgauge.sources.swaps import market_swaps
from fillgauge.sources.tables import read_table, read_trading_tables
from fillgauge.sources.ticks import (
    distinct_ticks,
    priced_ticks,
    tick_sort_key,
    timestamped_ticks,
)

# Placeholder value for a rolled-up dimension.
ALL = "all"

MEDIUM_FROM_USD = 1_000
LARGE_FROM_USD = 100_000


def _trade_day() -> Column:
    return day_of_ms("trade_ts").alias("day")


def _weighted_bps() -> Column:
    return weighted_mean("improvement_bps", "base_units").alias("weighted_bps")


def _weighted_bps_components() -> list[Column]:
    """Return the numerator (``gain``) and denominator (``weight``) of ``weighted_bps`` for further aggregation."""
    return [
        F.sum(F.col("improvement_bps") * as_double("base_units")).alias("gain"),
        F.sum(F.when(is_matched(), F.col("base_units"))).alias("weight"),
    ]


def daily_trend(scored: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Compute each market's daily, rolling and cumulative improvement. The rolling window uses calendar days."""
    daily_stats = scored.groupBy("symbol", _trade_day()).agg(
        F.count("*").alias("swap_count"),
        F.sum("base_units").alias("base_units"),
        F.count_if(is_matched()).alias("matched"),
        F.avg("improvement_bps").alias("mean_bps"),
        _weighted_bps(),
        share(F.col("improvement_bps") > 0).alias("better_share"),
        *_weighted_bps_components(),
    )

    def windowed_weighted_bps(frame_start: int) -> Column:
        window = (
            Window.partitionBy("symbol")
            .orderBy(F.unix_date("day"))
            .rangeBetween(frame_start, Window.currentRow)
        )
        return ratio(F.sum("gain").over(window), F.sum("weight").over(window))

    trends = {
        "trailing_bps": windowed_weighted_bps(1 - trailing_days),
        "to_date_bps": windowed_weighted_bps(Window.unboundedPreceding),
    }
    return daily_stats.withColumns(trends).drop("gain", "weight")


def attribute_daily_change(scored: DataFrame) -> DataFrame:
    """Attribute the day-over-day change in overall USD-weighted improvement to each market. Requires ``usd_value``.

    ``rate_effect_bps`` measures a market's change in execution quality since the previous day. ``mix_effect_bps``
    measures its gain or loss of volume share while above or below the average. Across markets, the effects sum to the
    daily change. A day is excluded unless both it and the previous day have matched swaps with a positive USD value.
    """
    daily_stats = (
        scored.filter(is_matched() & (F.col("usd_value") > 0))
        .groupBy("symbol", _trade_day())
        .agg(
            F.sum("usd_value").alias("usd"),
            weighted_mean("improvement_bps", "usd_value").alias("bps"),
        )
    )
    # Each window partition holds only one row per market.
    day_window = Window.partitionBy("day")
    volume_share = ratio("usd", F.sum("usd").over(day_window))
    current = materialize(
        daily_stats.select("symbol", "day", volume_share.alias("share"), "bps")
    )
    previous = current.withColumn("day", F.date_add("day", 1)).toDF(
        "symbol", "day", "previous_share", "previous_bps"
    )
    joined = current.join(previous, ["symbol", "day"], "full").fillna(
        0, ["share", "previous_share"]
    )

    current_share = F.col("share")
    previous_share = F.col("previous_share")
    overall = F.sum(current_share * F.col("bps"))
    previous_overall = F.sum(previous_share * F.col("previous_bps"))
    totals = {
        "overall_bps": overall.over(day_window),
        "previous_overall_bps": previous_overall.over(day_window),
    }
    excess_bps = F.coalesce("previous_bps", "bps") - F.col("previous_overall_bps")
    effects = {
        "rate_effect_bps": F.zeroifnull(
            current_share * (F.col("bps") - F.col("previous_bps"))
        ),
        "mix_effect_bps": (current_share - previous_share) * excess_bps,
    }
    return joined.withColumns(totals).dropna(subset=list(totals)).withColumns(effects)


def build_improvement_cube(scored: DataFrame) -> DataFrame:
    """Build an improvement cube over market, side, order type and size. Requires ``order_type`` and ``usd_value``."""
    dimensions = ["symbol", "side", "order_type", "size_band"]
    usd = F.col("usd_value")
    bps = F.col("improvement_bps")
    size_band = (
        F.when(usd < MEDIUM_FROM_USD, "small")
        .when(usd < LARGE_FROM_USD, "medium")
        .otherwise("large")
    )
    facts = scored.filter(is_matched()).select(
        "symbol",
        "side",
        F.coalesce(F.upper(F.trim("order_type")), F.lit("UNKNOWN")).alias("order_type"),
        F.when(usd.isNull(), "unknown").otherwise(size_band).alias("size_band"),
        bps,
        F.xxhash64(*SWAP_KEY).alias("tie_break"),
    )
    sliced = assign_sorted_slices(facts, [bps, "tie_break"])

    grouping_sets = product(
        *((F.col(name), F.lit(ALL).alias(name)) for name in dimensions)
    )
    group_keys = F.array(*(F.struct(*grouping_set) for grouping_set in grouping_sets))
    cells = sliced.groupBy(*dimensions).agg(
        F.count("*").alias("swaps"),
        F.sum(bps).alias("total"),
        F.count_if(bps > 0).alias("better"),
    )
    totals = (
        cells.select(F.inline(group_keys), "swaps", "total", "better")
        .groupBy(*dimensions)
        .agg(
            F.sum("swaps").alias("swap_count"),
            ratio(F.sum("total"), F.sum("swaps")).alias("mean_bps"),
            ratio(F.sum("better"), F.sum("swaps")).alias("better_share"),
        )
    )
    return totals.join(
        compute_sliced_medians(sliced, dimensions, group_keys, "improvement_bps"),
        dimensions,
    ).select(
        *dimensions,
        "swap_count",
        "mean_bps",
        F.col("median").alias("median_bps"),
        "better_share",
    )


def score_traders(scored: DataFrame) -> DataFrame:
    """Compute each trader's activity, gain over the exchange and volume rank. Requires ``trader`` and ``usd_value``."""
    matched_usd = F.when(is_matched() & (F.col("usd_value") > 0), F.col("usd_value"))
    traders = (
        scored.filter(F.isnotnull("trader"))
        .groupBy(F.lower("trader").alias("trader"))
        .agg(
            F.count("*").alias("swap_count"),
            F.count_distinct("order_uid").alias("order_count"),
            F.count_distinct("symbol").alias("market_count"),
            F.min("trade_ts").alias("first_ts"),
            F.max("trade_ts").alias("last_ts"),
            amount_or_zero(F.sum(matched_usd)).alias("usd_volume"),
            F.zeroifnull(
                F.sum(as_double(matched_usd) * F.col("improvement_bps") / BASIS_POINTS)
            ).alias("gain_usd"),
        )
        .withColumn("weighted_bps", BASIS_POINTS * ratio("gain_usd", "usd_volume"))
    )
    numbered = with_global_position(traders, [F.desc("usd_volume"), "trader"])
    ranks = numbered.groupBy("usd_volume").agg(F.min("position").alias("volume_rank"))
    return join_key_aggregates(numbered, ranks, ["usd_volume"]).select(
        *traders.columns, "volume_rank"
    )


def extreme_swaps(scored: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` best and worst swaps per market and day, among those with a fresh baseline."""
    bps = F.col("improvement_bps")
    candidates = scored.filter(is_fresh()).select(
        "*", _trade_day(), F.explode(F.lit(["best", "worst"])).alias("kind")
    )
    # Spark also applies the rank limit before the shuffle, so a high-volume day shuffles only a few rows per task.
    rank_window = Window.partitionBy("symbol", "day", "kind").orderBy(
        F.when(F.col("kind") == "best", -bps).otherwise(bps), "order_uid", "tx_hash"
    )
    top_swaps = candidates.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return top_swaps.select(
        "symbol",
        "day",
        "kind",
        "place",
        *SWAP_KEY,
        "trade_price",
        "baseline_price",
        bps,
    )


def summarise_orders(scored: DataFrame) -> DataFrame:
    """Aggregate each order's fills and compare them with its first fill's baseline. Requires ``fill_proportion``."""
    orders = scored.groupBy("symbol", "side", "order_uid").agg(
        F.count("*").alias("fills"),
        F.min("trade_ts").alias("first_ts"),
        F.max("trade_ts").alias("last_ts"),
        F.sum("base_units").alias("base_units"),
        F.sum("fill_proportion").alias("filled_share"),
        ratio(F.sum("quote_units"), F.sum("base_units")).alias("average_price"),
        F.min_by("baseline_price", F.struct("trade_ts", "tx_hash")).alias(
            "arrival_price"
        ),
        _weighted_bps(),
    )
    arrival_bps = improvement_bps("average_price", "arrival_price").alias("arrival_bps")
    return orders.select(
        *orders.drop("weighted_bps").columns, arrival_bps, "weighted_bps"
    )


def compare_settlements(scored: DataFrame) -> DataFrame:
    """Compare each market's swaps by settlement type: standalone, one-sided batch, or netted against the other side."""

    def sum_side_units(side: str) -> Column:
        return amount_or_zero(F.sum(F.when(F.col("side") == side, F.col("base_units"))))

    settlements = scored.groupBy("symbol", "tx_hash").agg(
        F.count("*").alias("swaps"),
        F.sum("base_units").alias("units"),
        F.least(sum_side_units("buy"), sum_side_units("sell")).alias("netted"),
        F.count("improvement_bps").alias("matched"),
        F.sum("improvement_bps").alias("total_bps"),
        *_weighted_bps_components(),
    )
    settlement_type = (
        F.when(F.col("swaps") == 1, "alone")
        .when(F.col("netted") > 0, "netted")
        .otherwise("one_sided")
    )
    return settlements.groupBy("symbol", settlement_type.alias("kind")).agg(
        F.count("*").alias("settlements"),
        F.sum("swaps").alias("swap_count"),
        F.sum("units").alias("base_units"),
        F.sum("netted").alias("netted_units"),
        ratio(F.sum("total_bps"), F.sum("matched")).alias("mean_bps"),
        ratio(F.sum("gain"), F.sum("weight")).alias("weighted_bps"),
    )


def deduct_fees(scored: DataFrame) -> DataFrame:
    """Compute gross and net improvement per market and day. Requires ``fee``, ``fee_usd`` and ``surplus_usd``."""
    # The fee is paid in the sold token, on top of the units sold.
    fee = F.greatest(as_double("fee"), F.lit(0.0))
    base = as_double("base_units")
    quote = as_double("quote_units")
    net_price = F.when(F.col("side") == "buy", ratio(quote + fee, base)).otherwise(
        ratio(quote, base + fee)
    )
    gross = F.col("improvement_bps")
    net = F.col("net")
    return (
        scored.filter(is_matched())
        .withColumn("net", improvement_bps(net_price))
        .groupBy("symbol", _trade_day())
        .agg(
            F.count("*").alias("swap_count"),
            weighted_mean(gross, "base_units").alias("gross_bps"),
            weighted_mean(net, "base_units").alias("net_bps"),
            F.count_if((gross > 0) & (net <= 0)).alias("lost_to_fees"),
            F.sum("fee_usd").alias("fee_usd"),
            F.sum("surplus_usd").alias("surplus_usd"),
        )
    )


def hourly_volatility(ticks: DataFrame) -> DataFrame:
    """Compute realised volatility per symbol and hour from the log returns of one-minute closing prices."""
    closes = (
        priced_ticks(ticks)
        .groupBy("symbol", floor_to("time_ms", MINUTE_MS).alias("minute_ms"))
        .agg(as_double(F.max_by("price", tick_sort_key())).alias("close"))
        .withColumn("hour_ms", floor_to("minute_ms", HOUR_MS))
    )
    previous_close = F.lag("close").over(
        Window.partitionBy("symbol", "hour_ms").orderBy("minute_ms")
    )
    returns = closes.withColumn("change", F.log(ratio("close", previous_close)))
    return returns.groupBy("symbol", "hour_ms").agg(
        F.count("*").alias("active_minutes"),
        (BASIS_POINTS * F.sqrt(F.sum(F.col("change") ** 2))).alias("volatility_bps"),
    )


def join_hourly_volatility(scored: DataFrame, ticks: DataFrame) -> DataFrame:
    """Left join ``hourly_volatility`` to the hourly swap improvement metrics."""
    hourly_stats = (
        scored.filter(is_matched())
        .groupBy("symbol", floor_to("trade_ts", HOUR_MS).alias("hour_ms"))
        .agg(
            F.count("*").alias("swap_count"),
            F.avg("improvement_bps").alias("mean_bps"),
            F.avg(F.abs("improvement_bps")).alias("mean_abs_bps"),
        )
    )
    return (
        hourly_volatility(ticks)
        .join(hourly_stats, ["symbol", "hour_ms"], "left")
        .fillna(0, ["swap_count"])
    )


def compare_volumes(
    swaps: DataFrame, ticks: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compute swap and tick counts and volumes per market and hour, plus the swaps' share of the combined volume."""
    market_ticks = (
        timestamped_ticks(ticks)
        .filter(F.col("qty") > 0)
        .join(markets, "symbol", "left_semi")
    )
    on_exchange = (
        distinct_ticks(market_ticks, "time_ms", "qty")
        .groupBy("symbol", floor_to("time_ms", HOUR_MS).alias("hour_ms"))
        .agg(F.count("*").alias("tick_count"), F.sum("qty").alias("exchange_units"))
    )
    on_chain = (
        market_swaps(swaps, markets)
        .groupBy("symbol", floor_to("trade_ts", HOUR_MS).alias("hour_ms"))
        .agg(F.count("*").alias("swap_count"), F.sum("base_units").alias("swap_units"))
    )
    volumes = on_chain.join(on_exchange, ["symbol", "hour_ms"], "full").select(
        "symbol",
        "hour_ms",
        *(F.zeroifnull(name).alias(name) for name in ("swap_count", "tick_count")),
        *(
            amount_or_zero(name).alias(name)
            for name in ("swap_units", "exchange_units")
        ),
    )
    return volumes.withColumn(
        "swap_share",
        ratio("swap_units", as_double("swap_units") + as_double("exchange_units")),
    )


def improvement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report improvement by market, side, order type and trade size, with all subtotals and exact medians."""
    return build_improvement_cube(
        market_improvements(spark, data_dir, ["order_type", "usd_value"])
    )


def improvement_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the day-over-day change in overall improvement into rate and mix effects per market."""
    return attribute_daily_change(market_improvements(spark, data_dir, ["usd_value"]))


def trader_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trader's gain or loss relative to exchange prices."""
    return score_traders(market_improvements(spark, data_dir, ["trader", "usd_value"]))


def best_and_worst_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five best and five worst executions per market and day."""
    return extreme_swaps(market_improvements(spark, data_dir))


def order_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each order across its partial fills and compare it with the arrival price at its first fill."""
    return summarise_orders(market_improvements(spark, data_dir, ["fill_proportion"]))


def settlement_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether swaps execute better when netted against opposite-side swaps in the same transaction."""
    return compare_settlements(market_improvements(spark, data_dir))


def net_of_fee_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report improvement net of fees alongside the venue-reported surplus."""
    return deduct_fees(
        market_improvements(spark, data_dir, ["fee", "fee_usd", "surplus_usd"])
    )


def improvement_by_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly execution quality alongside market volatility."""
    return join_hourly_volatility(
        market_improvements(spark, data_dir), read_table(spark, data_dir, "ticks")
    )


def venue_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare on-chain and exchange volume to show where the exchange is too illiquid to be a reliable baseline."""
    return compare_volumes(*read_trading_tables(spark, data_dir))
