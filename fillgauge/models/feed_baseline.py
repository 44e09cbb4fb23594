"""Estimate the per-minute exchange price from the other feeds, to provide a baseline during exchange data outages.

The model works on log prices. The true price is a random walk, and each feed reports it with its own bias and noise.
All three are fitted on minutes in which the exchange traded. An estimate is the precision-weighted mean of the feeds
in its minute and the adjacent minutes.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fillgauge.functions.numeric import as_double, ratio
from fillgauge.functions.time import MINUTE_MS, epoch_ms, floor_to
from fillgauge.periods import DEFAULT_CUTOFF, ceil_epoch_ms
from fillgauge.scratch import materialize
from fillgauge.sources.quotes import distinct_quotes
from fillgauge.sources.tables import read_tables
from fillgauge.sources.ticks import distinct_ticks, valid_ticks

_MINUTE_KEYS = ["symbol", "minute_ms"]

# A price is an outlier if it differs from every neighbouring minute by more than this threshold plus
# _DRIFT_DEVIATIONS standard deviations of the drift over the time between them.
_OUTLIER_THRESHOLD = 0.015
_DRIFT_DEVIATIONS = 5
_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)

# The default variance when there is no training data, and the lower bound on a fitted variance.
_PRIOR_VARIANCE = 0.002**2
_MIN_VARIANCE = 0.00001**2

# Gives a minute that contains only outliers negligible weight, unless no other minute is available.
_OUTLIER_VARIANCE = 1.0


def _minute_window() -> WindowSpec:
    """Return a per-symbol window over minutes. Its size scales with the time range, not the number of quotes."""
    return Window.partitionBy("symbol").orderBy("minute_ms")


def aggregate_feed_minutes(feed_prices: DataFrame) -> DataFrame:
    """Aggregate quotes per symbol, minute and feed into a count, a price sum and the median log price (``value``)."""
    minute = floor_to(epoch_ms("quoted_at"), MINUTE_MS).alias("minute_ms")
    return (
        distinct_quotes(feed_prices)
        .groupBy("symbol", minute, "feed")
        .agg(
            F.count("*").alias("quotes"),
            F.sum(as_double("price")).alias("total"),
            F.percentile_approx(F.log("price"), 0.5, 1_000).alias("value"),
        )
    )


def aggregate_exchange_minutes(ticks: DataFrame) -> DataFrame:
    """Compute the volume-weighted ``exchange_price`` per symbol and minute."""
    return (
        distinct_ticks(valid_ticks(ticks), "time_ms", "qty", "quote_qty")
        .groupBy("symbol", floor_to("time_ms", MINUTE_MS).alias("minute_ms"))
        .agg(ratio(F.sum("quote_qty"), F.sum("qty")).alias("exchange_price"))
    )


def fit_feed_errors(feed_minutes: DataFrame, exchange: DataFrame) -> DataFrame:
    """Estimate the ``bias`` and ``variance`` of each feed's error against the exchange."""
    errors = feed_minutes.join(exchange, _MINUTE_KEYS).select(
        "feed", (F.col("value") - F.log("exchange_price")).alias("error")
    )
    # Add one pseudo-observation so that a feed with few minutes does not get a near-zero variance.
    variance = (F.var_pop("error") * F.count("*") + _PRIOR_VARIANCE) / (
        F.count("*") + 1
    )
    inliers = errors.filter(F.abs("error") < _OUTLIER_THRESHOLD)
    return inliers.groupBy("feed").agg(
        F.percentile_approx("error", 0.5).alias("bias"), variance.alias("variance")
    )


def _minutes_to(offset: int) -> Column:
    """Return the minutes between the current row and the same symbol's row at ``offset``."""
    return (
        F.abs(F.lead("minute_ms", offset).over(_minute_window()) - F.col("minute_ms"))
        / MINUTE_MS
    )


def fit_drift(exchange: DataFrame) -> float:
    """Estimate the per-minute variance of the exchange's log returns."""
    log_price = F.log("exchange_price")
    log_return = F.lead(log_price).over(_minute_window()) - log_price
    returns = exchange.select(log_return.alias("move"), _minutes_to(1).alias("minutes"))
    [drift] = (
        returns.filter(F.abs("move") < _OUTLIER_THRESHOLD)
        .agg(F.avg(F.col("move") ** 2 / F.col("minutes")))
        .first()
    )
    return _PRIOR_VARIANCE if drift is None else max(drift, _MIN_VARIANCE)


def flag_inliers(feed_minutes: DataFrame, drift: float) -> DataFrame:
    """Add ``is_tame``, which is true if the price is within tolerance of any neighbouring minute's median."""
    medians = feed_minutes.groupBy(*_MINUTE_KEYS).agg(
        F.percentile_approx("value", 0.5).alias("middle")
    )

    def tolerance_band(offset: int) -> Column:
        radius = _OUTLIER_THRESHOLD + _DRIFT_DEVIATIONS * F.sqrt(
            drift * _minutes_to(offset)
        )
        return F.struct(
            F.lead("middle", offset).over(_minute_window()).alias("centre"),
            radius.alias("radius"),
        )

    bands = medians.select(
        *_MINUTE_KEYS,
        F.array(*map(tolerance_band, _NEIGHBOUR_OFFSETS)).alias("reaches"),
    )
    is_inlier = F.exists(
        "reaches", lambda band: F.abs(F.col("value") - band["centre"]) < band["radius"]
    )
    return (
        feed_minutes.join(bands, _MINUTE_KEYS)
        .withColumn("is_tame", is_inlier)
        .drop("reaches")
    )


def estimate_prices(
    feed_minutes: DataFrame, feed_errors: DataFrame, drift: float
) -> DataFrame:
    """Compute the unweighted ``feed_mean`` and the model's ``estimated_price`` per symbol and minute with quotes."""
    precision = F.when(
        F.col("is_tame"), 1 / F.coalesce("variance", F.lit(_PRIOR_VARIANCE))
    )
    inlier_level = F.sum(precision * (F.col("value") - F.zeroifnull("bias"))) / F.sum(
        precision
    )
    minute_stats = (
        flag_inliers(feed_minutes, drift)
        .join(feed_errors, "feed", "left")
        .groupBy(*_MINUTE_KEYS)
        .agg(
            ratio(F.sum("total"), F.sum("quotes")).alias("feed_mean"),
            F.coalesce(inlier_level, F.avg("value")).alias("level"),
            F.coalesce(1 / F.sum(precision), F.lit(_OUTLIER_VARIANCE)).alias(
                "variance"
            ),
        )
    )

    def weighted_terms(offset: int) -> tuple[Column, Column]:
        level, variance = (
            F.lead(name, offset).over(_minute_window())
            for name in ("level", "variance")
        )
        weight = 1 / (variance + drift * _minutes_to(offset))
        return F.zeroifnull(weight), F.zeroifnull(weight * level)

    weights, weighted_levels = zip(*map(weighted_terms, (-1, 0, 1)))
    return minute_stats.select(
        *_MINUTE_KEYS,
        "feed_mean",
        F.exp(sum(weighted_levels) / sum(weights)).alias("estimated_price"),
    )


def estimate_exchange_prices(
    feed_prices: DataFrame, ticks: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit on the minutes before ``cutoff`` and return estimates for later ones, joined to the actual price if any."""
    feed_minutes = materialize(aggregate_feed_minutes(feed_prices))
    exchange = materialize(aggregate_exchange_minutes(ticks))
    before_cutoff = F.col("minute_ms") + MINUTE_MS <= ceil_epoch_ms(cutoff)
    train_df = exchange.filter(before_cutoff)
    estimates = estimate_prices(
        feed_minutes,
        materialize(fit_feed_errors(feed_minutes, train_df)),
        fit_drift(train_df),
    )
    test_df = estimates.filter(~before_cutoff).join(exchange, _MINUTE_KEYS, "left")
    return test_df.select(
        *_MINUTE_KEYS, "feed_mean", "exchange_price", "estimated_price"
    )


def feed_baseline_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate the per-minute exchange price from the other feeds alone."""
    return estimate_exchange_prices(
        *read_tables(spark, data_dir, "feed_prices", "ticks"), cutoff
    )
