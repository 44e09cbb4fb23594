"""Predict the execution quality of a swap from features known when its order is placed.

Both models are trained on swaps with a fresh match before a cutoff and predict those after it. They are linear, so they
train in a few passes regardless of the row count, and their coefficients are interpretable.
"""

import math
from datetime import datetime

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.functions.numeric import as_double, clamp
from fillgauge.functions.time import DAY_MS
from fillgauge.periods import DEFAULT_CUTOFF, ceil_epoch_ms
from fillgauge.plans.markets import MARKET_SWAP_KEY, is_fresh, market_improvements
from fillgauge.scratch import materialize

# Swap columns required in the scored input.
ORDER_FIELDS = ["order_type", "partial_fill", "usd_value"]

_TYPICAL_LOG_USD = 3.0
_L2_PENALTY = 0.001

# Improvements beyond these quantiles are mispriced swaps and bad prints, which would dominate a least-squares fit.
_TRUSTED_QUANTILES = [0.03, 0.97]


def _feature_columns() -> dict[str, Column]:
    log_usd = F.when(F.col("usd_value") > 0, F.log10("usd_value"))
    size = clamp(log_usd - _TYPICAL_LOG_USD, -5, 5)
    time_of_day_angle = F.pmod("trade_ts", F.lit(DAY_MS)) * (2 * math.pi / DAY_MS)
    features = {
        "size": size,
        "size_squared": size * size,
        "size_unknown": log_usd.isNull(),
        "buys_base": F.col("side") == "buy",
        "is_buy_order": F.upper(F.trim("order_type")) == "BUY",
        "is_partial": F.col("partial_fill"),
        "clock_sine": F.sin(time_of_day_angle),
        "clock_cosine": F.cos(time_of_day_angle),
    }
    return {name: F.zeroifnull(as_double(value)) for name, value in features.items()}


def _train_test_split(
    scored: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the examples into a training set before ``cutoff`` and a test set at or after it."""
    # Prefix the symbol because it may be empty, and the encoder rejects an empty category.
    inputs = {"market": F.concat(F.lit("market "), "symbol"), **_feature_columns()}
    examples = scored.filter(is_fresh()).withColumns(inputs)
    examples = materialize(
        examples.select(*MARKET_SWAP_KEY, "trade_ts", "improvement_bps", *inputs)
    )
    before_cutoff = F.col("trade_ts") < ceil_epoch_ms(cutoff)
    return examples.filter(before_cutoff), examples.filter(~before_cutoff)


def _build_pipeline(estimator: Estimator) -> Pipeline:
    """Build a pipeline that feeds ``estimator`` the features and the one-hot market. Unseen markets are all zeros."""
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="market",
                outputCol="index",
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCol="index", outputCol="indicators"),
            VectorAssembler(
                inputCols=["indicators", *_feature_columns()], outputCol="features"
            ),
            estimator,
        ]
    )


def predict_improvement(
    scored: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the test swaps with their actual improvement and ``predicted_bps``, which is 0 without training data."""
    train_df, test_df = _train_test_split(scored, cutoff)
    bounds = train_df.approxQuantile("improvement_bps", _TRUSTED_QUANTILES, 0.0001)
    if bounds:
        labelled = train_df.withColumn("label", clamp("improvement_bps", *bounds))
        predictions = (
            _build_pipeline(LinearRegression(regParam=_L2_PENALTY))
            .fit(labelled)
            .transform(test_df)
        )
    else:
        predictions = test_df.withColumn("prediction", F.lit(0.0))
    return predictions.select(
        *MARKET_SWAP_KEY, "improvement_bps", F.col("prediction").alias("predicted_bps")
    )


def predict_underperformance(
    scored: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return whether each test swap did ``worse`` than the exchange, and the predicted ``probability`` of that."""
    is_worse = F.col("improvement_bps") < 0
    train_df, test_df = _train_test_split(scored, cutoff)
    if train_df.isEmpty():
        predictions = test_df.withColumn("probability", F.lit(0.5))
    else:
        classifier = LogisticRegression(
            family="binomial", regParam=_L2_PENALTY, tol=1e-4
        )
        model = _build_pipeline(classifier).fit(
            train_df.withColumn("label", as_double(is_worse))
        )
        predictions = model.transform(test_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return predictions.select(*MARKET_SWAP_KEY, is_worse.alias("worse"), "probability")


def improvement_regressor(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict price improvement from a swap's market, size and order settings."""
    return predict_improvement(
        market_improvements(spark, data_dir, ORDER_FIELDS), cutoff
    )


def underperformance_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that a swap underperforms the exchange, to support venue selection."""
    return predict_underperformance(
        market_improvements(spark, data_dir, ORDER_FIELDS), cutoff
    )
