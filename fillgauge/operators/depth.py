"""Compute the cost of filling a quantity against the ticks from a given time onwards.

Scanning forward from each trade would join it to every tick that it consumes. Running totals reduce this to two sorts.
Sorting by time gives the day's cumulative volume before each trade, and hence its *level*: the cumulative volume at
which it is filled. Sorting by level then matches it to the tick that reaches that volume. The totals use
``WideAmount``, so they are exact regardless of daily volume.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgauge.functions.numeric import WideAmount, amount_or_zero, as_double, ratio
from fillgauge.functions.time import day_of_ms
from fillgauge.operators.ordered import (
    running_min,
    running_totals,
    drop_adjacent_duplicates,
)
from fillgauge.operators.skew import apply_with_skew_handling
from fillgauge.schemas import SWAP_KEY, TICK_KEY
from fillgauge.sources.ticks import AMOUNTS

_DAY_KEYS = ["day", "symbol"]

# A trade has a null tick id, so it sorts before the ticks in the same millisecond.
_EVENT_ORDER = ["time_ms", "tick_id", "trade_hash"]


def _cumulative_amount(amount_col: str) -> WideAmount:
    return WideAmount(F.col(f"{amount_col}_whole"), F.col(f"{amount_col}_part"))


def _match_last_ticks(events: DataFrame, is_hot: bool) -> DataFrame:
    """Return the trades in ``events``, each with its ``level`` and the ``last`` tick that it consumes."""
    events = (
        events.distinct()
        if is_hot
        else drop_adjacent_duplicates(events, _DAY_KEYS, _EVENT_ORDER, "tick_id")
    )
    is_tick = F.isnotnull("tick_id")
    terms = {"ticks_so_far": is_tick.cast("int")}
    for name, amount in zip(AMOUNTS, map(WideAmount.of, AMOUNTS)):
        terms |= {f"{name}_whole": amount.whole, f"{name}_part": amount.part}
    totals = running_totals(
        events.withColumns(terms),
        _DAY_KEYS,
        _EVENT_ORDER,
        dict(zip(terms, terms)),
        sliced=is_hot,
    )

    level = (
        _cumulative_amount("qty") + WideAmount.of(amount_or_zero("trade.base_units"))
    ).carried()
    levels = totals.select(
        *_DAY_KEYS,
        "trade_hash",
        F.struct(level.whole.alias("whole"), level.part.alias("part")).alias("level"),
        F.when(is_tick, F.struct(*terms, "time_ms", *AMOUNTS)).alias("last"),
        F.when(~is_tick, F.struct("trade.*", *terms)).alias("trade"),
    )
    matched = running_min(
        levels,
        _DAY_KEYS,
        [F.desc_nulls_first("level"), "trade_hash"],
        "last",
        sliced=is_hot,
    )
    return matched.filter(F.isnotnull("trade")).select("trade.*", "level", "last")


def with_fill_cost(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add to ``market_swaps`` rows the ``cost`` of filling their base units from valid ``ticks`` at or after the trade.

    The last tick is prorated. ``ticks_used`` and ``fill_ms`` give the fill's tick count and duration. All three are
    null if the day's remaining volume is insufficient. Trades are filled independently and do not compete for ticks.
    """
    trade_events = trades.select(
        "symbol",
        F.col("trade_ts").alias("time_ms"),
        F.xxhash64(*SWAP_KEY).alias("trade_hash"),
        F.struct(*trades.columns).alias("trade"),
    )
    events = ticks.select(*TICK_KEY, "time_ms", *AMOUNTS).unionByName(
        trade_events, allowMissingColumns=True
    )
    fills = apply_with_skew_handling(
        events.withColumn("day", day_of_ms("time_ms")),
        _DAY_KEYS,
        hot=partial(_match_last_ticks, is_hot=True),
        ordinary=partial(_match_last_ticks, is_hot=False),
    )
    full_ticks_cost = (
        _cumulative_amount("last.quote_qty")
        - WideAmount.of("last.quote_qty")
        - _cumulative_amount("quote_qty")
    )
    qty_before_last = _cumulative_amount("last.qty") - WideAmount.of("last.qty")
    last_fraction = ratio(
        (
            WideAmount(F.col("level.whole"), F.col("level.part")) - qty_before_last
        ).as_double(),
        "last.qty",
    )
    return fills.select(
        *trades.columns,
        (
            full_ticks_cost.as_double() + last_fraction * as_double("last.quote_qty")
        ).alias("cost"),
        (F.col("last.ticks_so_far") - F.col("ticks_so_far")).alias("ticks_used"),
        (F.col("last.time_ms") - F.col("trade_ts")).alias("fill_ms"),
    )
