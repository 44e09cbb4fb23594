"""Price improvement and trading activity statistics. ``scored`` always refers to the output of ``score_markets``."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillgauge.functions.numeric import as_double, ratio
from fillgauge.functions.time import day_of, day_of_ms
from fillgauge.plans.markets import (
    MARKET_SWAP_KEY,
    is_fresh,
    is_matched,
    market_improvements,
    score_market_swaps,
)
from fillgauge.plans.reports import ALL
from fillgauge.schemas import SWAP_KEY
from fillgauge.scratch import materialize
from fillgauge.sources.swaps import TOKENS, distinct_swaps, market_swaps, with_market
from fillgauge.sources.tables import read_tables, read_trading_tables
from fillgauge.sources.ticks import distinct_ticks

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of a quantile sketch is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_SIZE_QUANTILES = 250

# Distinct counts are exact up to 2 ** _SKETCH_BITS and have a standard error of 0.8% above that.
_SKETCH_BITS = 14


def improvement_quantiles(
    scored: DataFrame, percents: tuple[int, ...] = PERCENTS
) -> DataFrame:
    """Estimate improvement percentiles for each market and for ``all``, using one mergeable sketch each."""
    matched = scored.where(is_matched()).withColumn(
        "symbol", F.explode(F.array("symbol", F.lit(ALL)))
    )
    fractions = [percent / 100 for percent in percents]
    quantiles = matched.groupBy("symbol").agg(
        F.count("*").alias("swap_count"),
        F.percentile_approx("improvement_bps", fractions, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(percents)), "quantiles")).alias(
        "percent", "bps"
    )
    return quantiles.select("symbol", "swap_count", by_percent).select(
        "symbol", "percent", "swap_count", "bps"
    )


def count_active_traders(
    swaps: DataFrame, markets: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate distinct traders per market, both daily and over a rolling window of ``trailing_days``.

    One theta sketch is built per token pair and day, then unioned for each market, ``all`` and the rolling windows.
    A theta sketch retains the smallest hashes, so each estimate depends only on the set of traders.
    """
    trader_swaps = swaps.where(
        F.isnotnull("block_time") & F.isnotnull("trader")
    ).withColumns(
        {"day": day_of("block_time"), "trader": F.xxhash64(F.lower("trader"))}
    )
    pair_sketches = materialize(
        distinct_swaps(trader_swaps, *TOKENS, "day", "trader")
        .groupBy(*TOKENS, "day")
        .agg(
            F.count("*").alias("swaps"),
            F.theta_sketch_agg("trader", _SKETCH_BITS).alias("traders"),
        )
    )
    sketch_union = F.theta_union_agg("traders", _SKETCH_BITS)
    daily_sketches = (
        with_market(pair_sketches, markets)
        .unionByName(
            pair_sketches.withColumn("symbol", F.lit(ALL)), allowMissingColumns=True
        )
        .groupBy("symbol", "day")
        .agg(F.sum("swaps").alias("swap_count"), sketch_union.alias("traders"))
    )
    window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - trailing_days, Window.currentRow)
    )
    return daily_sketches.select(
        "symbol",
        "day",
        "swap_count",
        F.theta_sketch_estimate("traders").alias("day_traders"),
        F.theta_sketch_estimate(sketch_union.over(window)).alias("week_traders"),
    )


def rank_swap_sizes(
    swaps: DataFrame, ticks: DataFrame, markets: DataFrame
) -> DataFrame:
    """For each swap, estimate the fraction of its market's ticks of equal or smaller size, to within 0.005."""
    midpoints = [(i + 0.5) / _SIZE_QUANTILES for i in range(_SIZE_QUANTILES)]
    size_quantiles = materialize(
        distinct_ticks(ticks.where(F.col("qty") > 0), "qty")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("tick_count"),
            F.percentile_approx(as_double("qty"), midpoints, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    trades = market_swaps(swaps, markets).withColumn("size", as_double("base_units"))
    quantile_rank = F.array_size(
        F.filter("quantiles", lambda quantile: quantile <= F.col("size"))
    )
    return trades.join(size_quantiles, "symbol", "left").select(
        *MARKET_SWAP_KEY,
        "base_units",
        F.zeroifnull("tick_count").alias("tick_count"),
        (quantile_rank / _SIZE_QUANTILES).alias("size_rank"),
    )


def bootstrap_intervals(
    scored: DataFrame,
    confidence: float = 0.95,
    resamples: int = 2_000,
    bundles: int = 16_384,
    min_swaps: int = 30,
) -> DataFrame:
    """Compute each market's weighted improvement, with a bootstrap confidence interval given at least ``min_swaps``.

    Swaps are hashed into ``bundles`` buckets and summed, then the buckets are resampled instead (Chamandy et al.,
    2012). Random buckets are as independent as the swaps, so the interval is the same while the row count per market
    stays bounded. In a small market, nearly every swap has its own bucket.
    """
    bucket_totals = (
        scored.where(is_matched())
        .groupBy(
            "symbol", F.pmod(F.xxhash64(*SWAP_KEY), F.lit(bundles)).alias("bundle")
        )
        .agg(
            F.count("*").alias("swaps"),
            F.sum(F.col("improvement_bps") * as_double("base_units")).alias("gain"),
            as_double(F.sum("base_units")).alias("weight"),
        )
    )

    def bootstrap_market(market_pdf: pd.DataFrame) -> pd.DataFrame:
        market_pdf = market_pdf.sort_values("bundle")
        gain = market_pdf["gain"].to_numpy()
        weight = market_pdf["weight"].to_numpy()
        swap_count = market_pdf["swaps"].sum()
        low = high = None
        if swap_count >= min_swaps:
            rng = np.random.default_rng(0)
            sample_indices = (
                rng.integers(len(gain), size=len(gain)) for _ in range(resamples)
            )
            means = [
                gain[indices].sum() / weight[indices].sum()
                for indices in sample_indices
            ]
            low, high = np.quantile(means, [(1 - confidence) / 2, (1 + confidence) / 2])
        return pd.DataFrame(
            [
                [
                    market_pdf["symbol"].iloc[0],
                    swap_count,
                    gain.sum() / weight.sum(),
                    low,
                    high,
                ]
            ]
        )

    output_schema = "symbol string, swap_count bigint, weighted_bps double, low_bps double, high_bps double"
    return bucket_totals.groupBy("symbol").applyInPandas(
        bootstrap_market, output_schema
    )


def draw_audit_sample(
    swaps: DataFrame,
    ticks: DataFrame,
    markets: DataFrame,
    sample_size: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size`` swaps per market and day, uniformly and deterministically by hash, then score them."""
    strata_cols = ["symbol", "day"]
    trades = market_swaps(swaps, markets).withColumn("day", day_of_ms("trade_ts"))
    sample_window = Window.partitionBy(*strata_cols).orderBy(
        F.xxhash64(F.lit(seed), *SWAP_KEY), *SWAP_KEY
    )
    selected = trades.withColumn("place", F.row_number().over(sample_window)).where(
        F.col("place") <= sample_size
    )
    sample = materialize(
        selected.join(
            trades.groupBy(*strata_cols).agg(F.count("*").alias("stratum_size")),
            strata_cols,
        )
    )
    weight = ratio("stratum_size", F.least("stratum_size", F.lit(sample_size))).alias(
        "sample_weight"
    )
    scored = score_market_swaps(sample, ticks)
    return scored.select(
        *strata_cols, "place", *SWAP_KEY, "improvement_bps", "stratum_size", weight
    )


def clip_outliers(scored: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each market's mean improvement after sigma clipping at ``sigmas`` standard deviations until convergence.

    Retained values always form a contiguous range, so the state between iterations is one row of bounds per market.
    """
    bps = F.col("improvement_bps")
    improvements = materialize(scored.where(is_matched()).select("symbol", bps))
    # The epsilon prevents floating-point error from removing a value that is exactly at the threshold.
    max_deviation = sigmas * (1 + 1e-12) * F.stddev_pop(bps)
    low = F.avg(bps) - max_deviation
    high = F.avg(bps) + max_deviation
    agg_exprs = [
        F.coalesce(F.max("swap_count"), F.count("*")).alias("swap_count"),
        F.count("*").alias("kept"),
        F.avg(bps).alias("mean_bps"),
        F.stddev_pop(bps).alias("stddev_bps"),
        F.greatest(low, F.min(bps)).alias("low"),
        F.least(high, F.max(bps)).alias("high"),
        ((F.min(bps) < F.max(bps)) & ((F.min(bps) < low) | (F.max(bps) > high))).alias(
            "clips"
        ),
    ]
    inliers = improvements.withColumn("swap_count", F.lit(None).cast("bigint"))
    converged = []
    while True:
        market_stats = materialize(inliers.groupBy("symbol").agg(*agg_exprs))
        converged.append(
            market_stats.where(~F.col("clips")).withColumn(
                "rounds", F.lit(len(converged))
            )
        )
        unconverged = market_stats.where("clips")
        if unconverged.isEmpty():
            break
        inliers = improvements.join(unconverged, "symbol").where(
            bps.between(F.col("low"), F.col("high"))
        )
    output_cols = ["symbol", "swap_count", "kept", "rounds", "mean_bps", "stddev_bps"]
    return reduce(DataFrame.unionByName, converged).select(*output_cols)


def fit_size_impact(scored: DataFrame) -> DataFrame:
    """Fit a least-squares regression of improvement on log trade size per market. Requires ``usd_value``."""
    bps = F.col("improvement_bps")
    log_size = F.log10("usd_value")
    slope = F.try_divide(F.covar_pop(bps, log_size), F.var_pop(log_size))
    residual_variance = F.greatest(
        F.var_pop(bps) - slope * F.covar_pop(bps, log_size), F.lit(0.0)
    )
    can_fit = (F.count("*") >= 3) & (F.min("usd_value") < F.max("usd_value"))
    return (
        scored.where(is_fresh() & (F.col("usd_value") > 0))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("swap_count"),
            F.when(can_fit, F.avg(bps) - slope * F.avg(log_size)).alias("intercept"),
            F.when(can_fit, slope).alias("slope"),
            F.when(can_fit, F.sqrt(residual_variance)).alias("rmse_bps"),
        )
    )


def approx_improvement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the improvement distribution, including its tails, per market and overall."""
    return improvement_quantiles(market_improvements(spark, data_dir))


def approx_distinct_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active traders per market and overall."""
    return count_active_traders(*read_tables(spark, data_dir, "swaps", "markets"))


def approx_swap_size_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each swap by size among its market's exchange trades. A single tick is a poor baseline for a large swap."""
    return rank_swap_sizes(*read_trading_tables(spark, data_dir))


def improvement_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each market's weighted improvement to assess its significance."""
    return bootstrap_intervals(market_improvements(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten scored swaps per market and day for manual review."""
    return draw_audit_sample(*read_trading_tables(spark, data_dir))


def clipped_mean_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sigma-clipped mean improvement per market, which is robust to mispriced swaps and bad ticks."""
    return clip_outliers(market_improvements(spark, data_dir))


def size_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how improvement varies with trade size in each market."""
    return fit_size_impact(market_improvements(spark, data_dir, ["usd_value"]))
