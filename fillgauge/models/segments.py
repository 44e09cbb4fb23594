"""Cluster traders by trading behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.concurrency import run_concurrently
from fillgauge.functions.numeric import ratio
from fillgauge.scratch import materialize
from fillgauge.sources.swaps import distinct_swaps
from fillgauge.sources.tables import read_table


def profile_traders(swaps: DataFrame) -> DataFrame:
    """Compute activity, average size and order type features per trader, from swaps with a positive USD value."""
    valid_swaps = swaps.filter(F.isnotnull("trader") & (F.col("usd_value") > 0))
    swap_count = F.count("*")
    return (
        distinct_swaps(valid_swaps, "trader", "usd_value", "order_type", "partial_fill")
        .groupBy(F.lower("trader").alias("trader"))
        .agg(
            F.log10(swap_count).alias("log_swaps"),
            F.log10(ratio(F.sum("usd_value"), swap_count)).alias("log_size"),
            (F.count_if(F.upper("order_type") == "BUY") / swap_count).alias(
                "buy_order_share"
            ),
            (F.count_if("partial_fill") / swap_count).alias("partial_share"),
        )
    )


def segment_traders(
    swaps: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each trader profile a ``segment``, using the lowest-cost k-means run on the standardised features."""
    profiles = materialize(profile_traders(swaps))
    features = profiles.drop("trader")
    if len(features.distinct().take(2)) < 2:
        return profiles.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(inputCols=features.columns, outputCol="raw").transform(
        profiles
    )
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    fit_jobs = (
        partial(
            KMeans(
                k=num_segments,
                seed=seed,
                maxIter=50,
                tol=0.002,
                predictionCol="segment",
            ).fit,
            scaled,
        )
        for seed in range(num_runs)
    )
    best_model = min(
        run_concurrently(swaps.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled).select(*profiles.columns, "segment")


def trader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster traders into four segments, so that price improvement can be compared among peers."""
    return segment_traders(read_table(spark, data_dir, "swaps"))
