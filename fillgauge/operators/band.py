"""Band joins: match trades to the price points whose interval lies within a tolerance of the trade time.

A point at ``ts`` that is followed by one at ``next_ts`` is a *candidate* for same-day trades with
``ts - tolerance < trade_ts < next_ts + tolerance``. A high-volume market has thousands of candidates per trade. They
form a contiguous run, so the nearest is one of the two points around the trade and the farthest is at one end of the
run. As-of lookups find either without enumerating the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.functions.aggregates import value_where
from fillgauge.functions.time import day_of_ms, distance_ms, floor_to
from fillgauge.operators.asof import look_up_in_day
from fillgauge.operators.points import with_baseline_price
from fillgauge.rules import Rules
from fillgauge.sources.ticks import tick_times


def _candidate_before(tolerance: Column | int) -> Column:
    return F.when(
        F.col("trade_ts") < F.col("before_until") + tolerance, F.col("before")
    )


def _candidate_after(tolerance: Column | int) -> Column:
    return F.when(F.col("after") - tolerance < F.col("trade_ts"), F.col("after"))


def nearer_ts(before_ts: Column, after_ts: Column) -> Column:
    """Return the timestamp nearer to the trade, preferring the earlier on a tie. Either may be null."""
    after_is_nearer = distance_ms("trade_ts", after_ts) < distance_ms(
        "trade_ts", before_ts
    )
    return F.when(before_ts.isNull() | after_is_nearer, after_ts).otherwise(before_ts)


def nearest_candidate_ts(tolerance: Column | int) -> Column:
    """Return the nearest candidate's timestamp for a row from ``CandidateMatcher.around``."""
    return nearer_ts(_candidate_before(tolerance), _candidate_after(tolerance))


class CandidateMatcher:
    """Match trades on ``keys`` to the points in ``ticks`` that are eligible under the ``last_point`` rule.

    The methods take trades with the keys and ``trade_ts``, and return one row per distinct combination of those.
    """

    def __init__(
        self, ticks: DataFrame, last_point: str, keys: Sequence[str] = ()
    ) -> None:
        self.keys = keys
        self._times = tick_times(ticks, keys)
        self._skips_close = last_point == "never"

    def around(self, trades: DataFrame, offsets: Sequence[int] = (0,)) -> DataFrame:
        """Find the points ``before`` and ``after`` each trade. The former's interval ends at ``before_until``."""
        neighbours = look_up_in_day(
            trades,
            self._times,
            self.keys,
            "trade_ts",
            offsets,
            skip_close=self._skips_close,
        )
        return neighbours.withColumn(
            "before_until",
            F.coalesce("after", "close_ts" if self._skips_close else "before"),
        )

    def runs(self, trades: DataFrame, tolerance: int) -> DataFrame:
        """Return each trade's candidate times ``first_ts``, ``last_ts``, ``nearest`` and ``farthest``, or nulls."""
        candidate_ts = F.coalesce(
            _candidate_before(tolerance), _candidate_after(tolerance)
        )
        first_ts = value_where(F.col("offset") == -tolerance, candidate_ts)
        runs = (
            self.around(trades, sorted({-tolerance, 0, tolerance - 1}))
            .groupBy(*self.keys, "day", "trade_ts")
            .agg(
                first_ts.alias("first_ts"),
                F.when(first_ts.isNotNull(), F.max("before")).alias("last_ts"),
                value_where(
                    F.col("offset") == 0, nearest_candidate_ts(tolerance)
                ).alias("nearest"),
                *([F.max("close_ts").alias("close_ts")] if self._skips_close else []),
            )
        )
        last_is_farther = distance_ms("trade_ts", "last_ts") > distance_ms(
            "trade_ts", "first_ts"
        )
        return runs.withColumn(
            "farthest",
            F.when(last_is_farther, F.col("last_ts")).otherwise(F.col("first_ts")),
        )

    def choose(self, trades: DataFrame, strategy: str, tolerance: int) -> DataFrame:
        """Select the ``nearest`` or ``farthest`` candidate's timestamp as ``baseline_ts``, or null if there is none."""
        if strategy == "nearest":
            candidates = self.around(trades).withColumn(
                strategy, nearest_candidate_ts(tolerance)
            )
        else:
            candidates = self.runs(trades, tolerance)
        return candidates.select(
            *self.keys, "trade_ts", F.col(strategy).alias("baseline_ts")
        )


def find_baselines(
    trades: DataFrame, ticks: DataFrame, rules: Rules, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``baseline_ts``, ``baseline_price`` and ``diff_ms`` per key and ``trade_ts``, or nulls if unmatched."""
    matches = CandidateMatcher(ticks, rules.last_point, keys).choose(
        trades, rules.pick, rules.tolerance_ms
    )
    baselines = with_baseline_price(matches, ticks, keys, rules.fail_on_zero)
    return baselines.withColumn("diff_ms", distance_ms("trade_ts", "baseline_ts"))


def match_prices(
    trades: DataFrame, ticks: DataFrame, rules: Rules, keys: Sequence[str] = ()
) -> DataFrame:
    """Left-join trades to ``find_baselines``. Each timestamp is matched once, however many trades share it."""
    return trades.join(
        find_baselines(trades, ticks, rules, keys), [*keys, "trade_ts"], "left"
    )


def list_candidates(
    trades: DataFrame, intervals: DataFrame, tolerance: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Left-join each trade to all its candidates. ``intervals`` are points with their ``next_ts``.

    Use this when every candidate is needed. Intervals are exploded into the time buckets that they overlap, which
    turns the range join into an equi-join. Each trade is in exactly one bucket, so there are no duplicate pairs.
    """
    width = 2 * tolerance
    low = F.col("ts") - tolerance
    high = F.col("next_ts") + tolerance
    exploded = intervals.withColumn(
        "bucket", F.explode(F.sequence(floor_to(low, width), high, F.lit(width)))
    )
    exploded = exploded.withColumn("day", day_of_ms("ts"))
    bucketed_trades = trades.withColumns(
        {"bucket": floor_to("trade_ts", width), "day": day_of_ms("trade_ts")}
    )
    key_aliases = {name: f"point_{name}" for name in (*keys, "day", "bucket")}
    keys_match = [F.col(name) == F.col(alias) for name, alias in key_aliases.items()]
    in_band = [low < F.col("trade_ts"), F.col("trade_ts") < high]
    joined = bucketed_trades.join(
        exploded.withColumnsRenamed(key_aliases), keys_match + in_band, "left"
    )
    return joined.drop("day", "bucket", *key_aliases.values())
