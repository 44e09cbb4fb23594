"""Rank swaps by how anomalous they are relative to other swaps in the same market.

The features are a swap's price improvement, size and fee, and the market moves just before and after it. Each feature
is scaled by its market's median and interquartile range, which are robust to outliers. The score is the Mahalanobis
distance of the scaled features, so it also detects unusual combinations, such as a good price on a very large swap.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.functions.aggregates import value_where
from fillgauge.functions.numeric import clamp, ratio
from fillgauge.functions.pricing import BASIS_POINTS, change_bps, improvement_bps
from fillgauge.functions.time import MINUTE_MS
from fillgauge.operators.ordered import with_global_position
from fillgauge.operators.points import lookup_asof_prices
from fillgauge.operators.skew import join_key_aggregates
from fillgauge.plans.markets import MARKET_SWAP_KEY
from fillgauge.scratch import materialize
from fillgauge.sources.swaps import market_swaps
from fillgauge.sources.tables import read_trading_tables
from fillgauge.sources.ticks import valid_ticks

# Maps each feature to the reason reported when it is a swap's most anomalous feature.
FEATURE_REASONS = {
    "improvement_bps": "price",
    "log_usd": "size",
    "log_fee_bps": "fee",
    "move_before_bps": "move_before",
    "move_after_bps": "move_after",
}

# Time window before and after a swap over which the market move is measured.
HORIZON_MS = 5 * MINUTE_MS

# Normally distributed features would reach this score less than once in a million swaps.
ANOMALY_THRESHOLD = 6.0

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349

# Lower bound on the scale, in feature units, for when most swaps have the same value (e.g. a flat fee).
_MIN_SPREAD = 0.1

# Swap count at which a market's own median and spread get the same weight as the pooled estimates from all markets.
_POOLING_SWAPS = 20

_SHRINKAGE = 0.05


def build_swap_features(
    swaps: DataFrame, ticks: DataFrame, markets: DataFrame, horizon_ms: int = HORIZON_MS
) -> DataFrame:
    """Compute the features of each market swap. Moves are positive in the direction of the swap's price impact."""
    trades = market_swaps(swaps, markets, ["usd_value", "fee"])
    offsets = {"earlier": -horizon_ms, "baseline_price": 0, "later": horizon_ms}
    prices = (
        lookup_asof_prices(
            trades,
            valid_ticks(ticks),
            ["symbol"],
            list(offsets.values()),
            max_age_ms=horizon_ms - 1,
        )
        .groupBy("symbol", "trade_ts")
        .agg(
            *(
                value_where(F.col("offset") == ms, "baseline_price").alias(name)
                for name, ms in offsets.items()
            )
        )
    )
    is_buy = F.col("side") == "buy"
    direction = F.when(is_buy, 1).otherwise(-1)
    fee_bps = BASIS_POINTS * ratio(
        "fee", F.when(is_buy, F.col("quote_units")).otherwise(F.col("base_units"))
    )
    return join_key_aggregates(trades, prices, ["symbol", "trade_ts"]).select(
        *MARKET_SWAP_KEY,
        "trade_ts",
        improvement_bps().alias("improvement_bps"),
        F.log10("usd_value").alias("log_usd"),
        (F.signum(fee_bps) * F.log1p(F.abs(fee_bps))).alias("log_fee_bps"),
        (direction * change_bps("baseline_price", "earlier")).alias("move_before_bps"),
        (direction * change_bps("later", "baseline_price")).alias("move_after_bps"),
    )


def _quartile_aggs(suffix: str) -> list[Column]:
    return [
        F.struct(
            F.count(name).alias("count"),
            F.percentile_approx(name, [0.25, 0.5, 0.75]).alias("at"),
        ).alias(f"{name}_{suffix}")
        for name in FEATURE_REASONS
    ]


def standardise(features: DataFrame) -> DataFrame:
    """Add ``scaled``, an array of the features as per-market robust z-scores, with 0 for missing values."""
    pooled_stats = features.agg(*_quartile_aggs("pooled")).first()
    market_stats = materialize(features.groupBy("symbol").agg(*_quartile_aggs("own")))

    def scale_feature(name: str) -> Column:
        stats = F.col(f"{name}_own")
        pooled_quartiles = pooled_stats[f"{name}_pooled"]["at"] or [0.0] * 3
        weight = stats["count"] / (stats["count"] + _POOLING_SWAPS)
        q1, median, q3 = (
            weight * stats["at"][index] + (1 - weight) * pooled_quartiles[index]
            for index in range(3)
        )
        spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD))
        return F.zeroifnull((F.col(name) - median) / spread)

    z_scores = F.array(*map(scale_feature, FEATURE_REASONS))
    return features.join(market_stats, "symbol").select(
        *features.columns, z_scores.alias("scaled")
    )


def fit_precision_matrix(standardised: DataFrame) -> np.ndarray:
    """Estimate the inverse covariance of the scaled features, clipping extreme values to prevent outlier masking."""
    n_features = len(FEATURE_REASONS)
    clipped = [
        clamp(F.col("scaled")[index], -ANOMALY_THRESHOLD, ANOMALY_THRESHOLD)
        for index in range(n_features)
    ]
    moments = standardised.agg(
        *(F.zeroifnull(F.avg(x * y)) for x, y in product(clipped, clipped))
    ).first()
    covariance = np.reshape(moments, (n_features, n_features))
    return np.linalg.inv(
        (1 - _SHRINKAGE) * covariance + _SHRINKAGE * np.eye(n_features)
    )


def rank_anomalies(features: DataFrame) -> DataFrame:
    """Add an anomaly ``score``, its main ``reason`` and a ``rank`` (highest first) to ``build_swap_features`` rows."""
    standardised = standardise(materialize(features))
    scaled = F.col("scaled")
    # With the precision matrix factored as W'W, the Mahalanobis distance is the norm of W times the feature vector.
    whitening = np.linalg.cholesky(fit_precision_matrix(standardised)).T.tolist()
    score = F.sqrt(
        sum(
            sum(weight * scaled[index] for index, weight in enumerate(row)) ** 2
            for row in whitening
        )
    )
    deviations = (
        F.struct(F.abs(scaled[index]).alias("by"), F.lit(reason).alias("reason"))
        for index, reason in enumerate(FEATURE_REASONS.values())
    )
    scored = standardised.withColumns(
        {"score": score, "reason": F.greatest(*deviations)["reason"]}
    ).drop("scaled")
    ranked = with_global_position(
        scored, [F.desc("score"), *MARKET_SWAP_KEY]
    ).withColumnRenamed("position", "rank")
    return ranked.withColumn("unusual", F.col("score") >= ANOMALY_THRESHOLD)


def unusual_swap_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all market swaps by an anomaly score based on price, size, fee and the surrounding market moves."""
    return rank_anomalies(build_swap_features(*read_trading_tables(spark, data_dir)))
