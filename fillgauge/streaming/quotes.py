"""Streaming jobs for price feed quotes."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillgauge.functions.aggregates import build_aggregations
from fillgauge.functions.time import day_of, epoch_ms, floor_to
from fillgauge.operators.keyed import find_upsert_changes, last_per_key, keep_latest_by
from fillgauge.periods import covered_days
from fillgauge.schemas import AMOUNT_TYPE, INPUT_SCHEMAS
from fillgauge.scratch import materialize
from fillgauge.sinks.table import TableSpec
from fillgauge.sinks.warehouse import Warehouse
from fillgauge.sources.quotes import QUOTE_ORDER, valid_quotes
from fillgauge.streaming.runner import start_stream
from fillgauge.streaming.tallies import ID_BITMAP_SCHEMA, IncrementalAggregation

# An inactivity gap longer than this ends a session.
SESSION_GAP = timedelta(seconds=300)

# A session is frozen if it has at least this many quotes, all at the same price.
FROZEN_MIN_QUOTES = 3

_FEED_SYMBOL_KEY = ["feed", "symbol"]
_INTERVAL_SCHEMA = {
    "feed": "string",
    "symbol": "string",
    "first_at": "timestamp",
    "last_at": "timestamp",
    "quote_count": "bigint",
    "low_price": AMOUNT_TYPE,
    "high_price": AMOUNT_TYPE,
}
_MEASURES = {
    "first_at": F.min,
    "last_at": F.max,
    "quote_count": F.sum,
    "low_price": F.min,
    "high_price": F.max,
}

LATEST_PRICES = TableSpec(
    "live", "latest_prices", INPUT_SCHEMAS["feed_prices"], time="quoted_at"
)

# Sessions are partitioned by end date, so new quotes can find the sessions they extend. Counts are stored per day, so a
# batch can idempotently recompute some days without reading the others.
_SESSION_SCHEMA = {
    **_INTERVAL_SCHEMA,
    "frozen": "boolean",
    "daily_counts": "array<struct<day:date,quote_count:bigint>>",
}
FEED_SESSIONS = TableSpec("live", "feed_sessions", _SESSION_SCHEMA, time="last_at")

# Quotes are pre-aggregated into tumbling windows (slots) as long as the session gap, so no slot spans two sessions.
_SLOT_SCHEMA = {**_INTERVAL_SCHEMA, "slot_ms": "bigint"}
QUOTE_SLOTS = TableSpec("state", "quote_slots", _SLOT_SCHEMA, time="slot_ms")
QUOTE_AGGREGATION = IncrementalAggregation(
    TableSpec(
        "state",
        "quote_tallies",
        {**_SLOT_SCHEMA, **ID_BITMAP_SCHEMA},
        "slot_ms",
        ["slot_ms"],
    ),
    totals=QUOTE_SLOTS,
    key=[*_FEED_SYMBOL_KEY, "slot_ms"],
    measures=_MEASURES,
    id_column="quote_id",
)


def _quotes_to_intervals(quotes: DataFrame) -> DataFrame:
    """Convert each quote to a single-quote interval and assign its time slot."""
    return quotes.withColumns(
        {
            **dict.fromkeys(["first_at", "last_at"], F.col("quoted_at")),
            **dict.fromkeys(["low_price", "high_price"], F.col("price")),
            "quote_count": F.lit(1),
            "slot_ms": floor_to(
                epoch_ms("quoted_at"), SESSION_GAP // timedelta(milliseconds=1)
            ),
        }
    )


def sessionize(intervals: DataFrame) -> DataFrame:
    """Merge possibly overlapping intervals into sessions, attributing each interval's ``quote_count`` to its ``day``."""
    window = Window.partitionBy(*_FEED_SYMBOL_KEY).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = intervals.withColumn(
        "starts", F.col("first_at") > max_previous_end + SESSION_GAP
    )
    with_session_ids = with_start_flags.withColumn(
        "session", F.count_if("starts").over(window)
    )
    by_day = with_session_ids.groupBy(*_FEED_SYMBOL_KEY, "session", "day").agg(
        *build_aggregations(_MEASURES)
    )
    daily_counts = F.sort_array(F.collect_list(F.struct("day", "quote_count"))).alias(
        "daily_counts"
    )
    sessions = by_day.groupBy(*_FEED_SYMBOL_KEY, "session").agg(
        *build_aggregations(_MEASURES), daily_counts
    )
    is_frozen = (F.col("quote_count") >= FROZEN_MIN_QUOTES) & (
        F.col("low_price") == F.col("high_price")
    )
    return sessions.withColumn("frozen", is_frozen).select(*_SESSION_SCHEMA)


def absorb_latest(warehouse: Warehouse, latest: DataFrame) -> None:
    """Upsert ``latest`` (one quote per feed and symbol) into ``live.latest_prices``, keeping newer stored quotes."""
    table = warehouse.table(LATEST_PRICES)
    table.apply(
        materialize(
            find_upsert_changes(
                table.read(), latest, _FEED_SYMBOL_KEY, keep_latest_by(QUOTE_ORDER)
            )
        ),
        _FEED_SYMBOL_KEY,
    )


def absorb_quotes(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Aggregate the unseen quotes in a validated batch, and merge the affected days' slots with adjacent sessions.

    Only the batch's feeds and symbols are processed. Each has a bounded number of slots per day, regardless of quote rate.
    """
    days = covered_days(QUOTE_AGGREGATION.add(warehouse, _quotes_to_intervals(quotes)))
    if not days:
        return
    table = warehouse.table(FEED_SESSIONS)
    daily_key = [*_FEED_SYMBOL_KEY, "day"]
    affected_keys = quotes.select(
        *_FEED_SYMBOL_KEY,
        day_of("quoted_at").alias("day"),
        F.lit(True).alias("is_restated")
    ).distinct()
    slots = (
        warehouse.table(QUOTE_SLOTS)
        .read(days)
        .join(affected_keys, daily_key, "left_semi")
    )

    stored_sessions = (
        table.read().filter(F.col("day") >= F.date_sub(F.lit(min(days)), 1)).drop("day")
    )
    days_within_gap = F.sequence(
        day_of(F.col("first_at") - SESSION_GAP), day_of(F.col("last_at") + SESSION_GAP)
    )
    affected_days = affected_keys.groupBy(*_FEED_SYMBOL_KEY).agg(
        F.collect_list("day").alias("days")
    )
    affected_sessions = materialize(
        stored_sessions.join(affected_days, _FEED_SYMBOL_KEY).filter(
            F.arrays_overlap(days_within_gap, "days")
        )
    )
    stored_intervals = (
        affected_sessions.drop("quote_count")
        .select("*", F.inline("daily_counts"))
        .join(affected_keys, daily_key, "left")
    )
    stored_intervals = stored_intervals.withColumn(
        "quote_count", F.when(F.col("is_restated"), 0).otherwise(F.col("quote_count"))
    )

    merged_sessions = sessionize(
        slots.select(*_INTERVAL_SCHEMA, "day").union(
            stored_intervals.select(*_INTERVAL_SCHEMA, "day")
        )
    )
    table.upsert(
        materialize(merged_sessions),
        affected_sessions.select(*_FEED_SYMBOL_KEY, "first_at"),
        table.partitions_of(affected_sessions),
    )


def track_latest_prices(
    warehouse: Warehouse, feed_prices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep the most recent quote of each feed and symbol in ``live.latest_prices``.

    The state of this aggregation is one quote per row of the board, so it needs no watermark.
    """
    latest = last_per_key(valid_quotes(feed_prices), _FEED_SYMBOL_KEY, QUOTE_ORDER)
    return start_stream(
        warehouse, LATEST_PRICES.name, latest, partial(absorb_latest, warehouse), every
    )


def track_feed_sessions(
    warehouse: Warehouse, feed_prices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the quote sessions for each feed and symbol in ``live.feed_sessions``, flagging frozen sessions."""
    quotes = valid_quotes(feed_prices)
    return start_stream(
        warehouse, FEED_SESSIONS.name, quotes, partial(absorb_quotes, warehouse), every
    )
