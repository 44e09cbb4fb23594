"""Swap execution prices and price improvement over a baseline. A positive improvement favours the trader."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillgauge.functions.columns import ColumnOrName, as_column
from fillgauge.functions.numeric import ratio
from fillgauge.rules import Pair

BASIS_POINTS = 10_000


def pair_side(pair: Pair) -> Column:
    """Return ``buy`` if the swap buys the base token, ``sell`` if it buys the quote token, and null otherwise."""
    buy_token = F.col("buy_token")
    return F.when(buy_token == pair.base, "buy").when(buy_token == pair.quote, "sell")


def pair_base_units(pair: Pair) -> Column:
    """Return the base token amount traded by a swap, used as its weight in weighted means."""
    side = pair_side(pair)
    return F.when(side == "buy", F.col("units_bought")).when(
        side == "sell", F.col("units_sold")
    )


def execution_price(pair: Pair, fail_on_zero: bool = False) -> Column:
    """Return the execution price in quote tokens per base token.

    Expects swaps already filtered to ``pair``: ``sell_token`` is not checked when a swap buys the quote token.
    """
    side = pair_side(pair)
    sells_quote_token = F.col("sell_token") == pair.quote
    return F.when(
        side == "sell", ratio("units_bought", "units_sold", fail_on_zero)
    ).when(
        (side == "buy") & sells_quote_token,
        ratio("units_sold", "units_bought", fail_on_zero),
    )


def price_improvement(
    price: ColumnOrName = "trade_price",
    baseline: ColumnOrName = "baseline_price",
    side: ColumnOrName = "side",
) -> Column:
    """Return the quote tokens gained per base token by trading at ``price`` instead of ``baseline``."""
    price = as_column(price)
    baseline = as_column(baseline)
    return F.when(as_column(side) == "buy", baseline - price).otherwise(
        price - baseline
    )


def improvement_bps(
    price: ColumnOrName = "trade_price", baseline: ColumnOrName = "baseline_price"
) -> Column:
    """Return the price improvement in basis points of the baseline, which is comparable across markets."""
    return ratio(BASIS_POINTS * price_improvement(price, baseline), baseline)


def change_bps(value: ColumnOrName, reference: ColumnOrName) -> Column:
    """Return the relative change from ``reference`` to ``value`` in basis points."""
    return BASIS_POINTS * (ratio(value, reference) - 1)
