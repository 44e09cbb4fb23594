"""Filters and projections for exchange trades (ticks)."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.rules import WETH_USDC, Pair
from fillgauge.schemas import TICK_KEY

AMOUNTS = ["qty", "quote_qty"]


def pair_ticks(ticks: DataFrame, pair: Pair = WETH_USDC) -> DataFrame:
    """Return all ticks for the pair's symbol. A millisecond with invalid amounts still yields a point with a null price."""
    return ticks.filter(F.col("symbol") == pair.symbol)


def distinct_ticks(ticks: DataFrame, *columns: str) -> DataFrame:
    """Select the tick key and ``columns``, then deduplicate. Duplicates are identical, so other columns need not be shuffled."""
    return ticks.select(*TICK_KEY, *columns).distinct()


def timestamped_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.filter(F.isnotnull("time_ms"))


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a non-null timestamp and positive amounts of both tokens."""
    return timestamped_ticks(ticks).filter(
        (F.col("qty") > 0) & (F.col("quote_qty") > 0)
    )


def priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a non-null timestamp and a positive price."""
    return timestamped_ticks(ticks).filter(F.col("price") > 0)


def tick_times(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select ``keys`` and the timestamp ``ts`` from ticks with a non-null timestamp, without deduplicating."""
    return timestamped_ticks(ticks).select(*keys, F.col("time_ms").alias("ts"))


def tick_sort_key() -> Column:
    """Return a numeric key ordering ticks by time, then ID. It allows hash aggregation, whereas a struct forces a sort."""
    return F.col("time_ms").cast("decimal(16,0)") * F.lit(Decimal(2**64)) + F.col(
        "tick_id"
    )
