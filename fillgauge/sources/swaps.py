"""Filters and projections for the upstream swaps table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.functions.numeric import ratio
from fillgauge.functions.time import day_of, epoch_ms
from fillgauge.periods import Period
from fillgauge.rules import WETH_USDC, Pair
from fillgauge.schemas import SWAP_FIELDS, SWAP_KEY

TOKENS = ["buy_token", "sell_token"]


def matches_pair(pair: Pair = WETH_USDC) -> Column:
    """Return a predicate that is true when ``token_pair`` exactly matches either spelling of ``pair``."""
    return F.col("token_pair").isin(pair.spellings)


def distinct_swaps(swaps: DataFrame, *columns: str) -> DataFrame:
    """Select the swap key and ``columns``, then deduplicate. Duplicates are identical, so other columns need not be shuffled."""
    return swaps.select(*SWAP_KEY, *columns).distinct()


def valid_swaps(swaps: DataFrame) -> DataFrame:
    """Return swaps with a non-null timestamp and positive amounts of both tokens."""
    return swaps.filter(
        F.isnotnull("block_time")
        & (F.col("units_sold") > 0)
        & (F.col("units_bought") > 0)
    )


def extract_swaps(
    swaps: DataFrame, period: Period | None = None, pair: Pair = WETH_USDC
) -> DataFrame:
    """Return the deduplicated swaps of ``pair`` with all fields, optionally filtered to ``period``.

    A daily extract reads only the month partitions of its start and end, so it misses swaps stored in other
    partitions. Longer periods exclude the same swaps, so that a backfill matches the equivalent daily runs.
    """
    if period is not None:
        day = day_of("block_time")
        in_expected_partition = F.col("block_month").between(
            F.trunc(day, "month"), F.trunc(F.date_add(day, 1), "month")
        )
        swaps = swaps.filter(
            period.holds_month("block_month")
            & period.holds_time("block_time")
            & in_expected_partition
        )
    return swaps.filter(matches_pair(pair)).select(*SWAP_FIELDS).distinct()


def market_directions(markets: DataFrame) -> DataFrame:
    """Return one row per market and ``side``, with the ``buy_token`` and ``sell_token`` for that side."""
    token_pairs = F.array_distinct(
        F.array(
            F.array("base_token", "quote_token"), F.array("quote_token", "base_token")
        )
    )
    tokens = F.col("tokens")
    return markets.withColumn("tokens", F.explode(token_pairs)).select(
        "symbol",
        tokens[0].alias("buy_token"),
        tokens[1].alias("sell_token"),
        F.when(tokens[0] == F.col("base_token"), "buy").otherwise("sell").alias("side"),
    )


def with_market(swaps: DataFrame, markets: DataFrame) -> DataFrame:
    """Join each swap to every market that lists its two tokens, adding the market's ``symbol`` and the swap's ``side``."""
    return swaps.join(market_directions(markets), TOKENS)


def market_swaps(
    swaps: DataFrame, markets: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each market's valid, deduplicated swaps in its base and quote units, passing ``extra_columns`` through."""
    is_buy = F.col("side") == "buy"
    units_bought = F.col("units_bought")
    units_sold = F.col("units_sold")
    return (
        with_market(valid_swaps(swaps), markets)
        .select(
            "symbol",
            *SWAP_KEY,
            epoch_ms("block_time").alias("trade_ts"),
            "side",
            F.when(is_buy, units_bought).otherwise(units_sold).alias("base_units"),
            F.when(is_buy, units_sold).otherwise(units_bought).alias("quote_units"),
            *extra_columns,
        )
        .distinct()
        .withColumn("trade_price", ratio("quote_units", "base_units"))
    )
