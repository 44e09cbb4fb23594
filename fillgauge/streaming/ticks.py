"""Streaming jobs for exchange trades (ticks)."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillgauge.functions.numeric import ratio
from fillgauge.functions.time import MINUTE_MS, day_of_ms, floor_to
from fillgauge.jobs.decoding import admit_pages
from fillgauge.operators.keyed import find_upsert_changes, keep_latest_by
from fillgauge.schemas import AMOUNT_TYPE, INPUT_SCHEMAS, TICK_KEY
from fillgauge.scratch import materialize
from fillgauge.sinks.table import SHARD_BY_SYMBOL, TableSpec
from fillgauge.sinks.warehouse import TAPE_ORDER, Warehouse
from fillgauge.sources.pages import (
    DEDUP_ORDER,
    id_block,
    latest_tick_versions,
    parse_pages,
)
from fillgauge.sources.ticks import AMOUNTS, valid_ticks
from fillgauge.streaming.runner import start_stream
from fillgauge.streaming.tallies import ID_BITMAP_SCHEMA, IncrementalAggregation

_PAGED_TICK_SCHEMA = {**INPUT_SCHEMAS["ticks"], "page_id": "bigint", "position": "int"}
_MINUTE_SCHEMA = {
    "symbol": "string",
    "minute_ms": "bigint",
    "tick_count": "bigint",
    "qty": AMOUNT_TYPE,
    "quote_qty": AMOUNT_TYPE,
}

PAGED_TICKS = TableSpec(
    "live",
    "paged_ticks",
    _PAGED_TICK_SCHEMA,
    time="time_ms",
    order=TAPE_ORDER,
    shard=SHARD_BY_SYMBOL,
)
MINUTE_VWAP = TableSpec(
    "live",
    "minute_vwap",
    {**_MINUTE_SCHEMA, "vwap": "double", "last_ms": "bigint"},
    time="minute_ms",
)

# A later page may move a tick to any other day partition, so this index locates the stored version by ID.
ID_BLOCK_DAYS = TableSpec(
    "state",
    "id_block_days",
    {"symbol": "string", "id_block": "bigint", "day": "date"},
    partition="id_range",
    partition_type="bigint",
)
_BLOCKS_PER_RANGE_BITS = 20

TICK_AGGREGATION = IncrementalAggregation(
    TableSpec(
        "state",
        "tick_tallies",
        {**_MINUTE_SCHEMA, "last_ms": "bigint", **ID_BITMAP_SCHEMA},
        "minute_ms",
        ["minute_ms"],
    ),
    totals=MINUTE_VWAP,
    key=["symbol", "minute_ms"],
    measures={"tick_count": F.sum, "qty": F.sum, "quote_qty": F.sum, "last_ms": F.max},
    id_column="tick_id",
    id_scope=["symbol"],
    finish=lambda df: df.withColumn("vwap", ratio("quote_qty", "qty")),
)


def _update_and_get_id_block_days(
    warehouse: Warehouse, tick_versions: DataFrame
) -> list[date | None]:
    """Index the ID blocks in ``tick_versions`` by day, and return every day partition that has ever held one of them."""
    index = warehouse.table(ID_BLOCK_DAYS)
    block = id_block("tick_id")
    id_range = F.shiftright(block, _BLOCKS_PER_RANGE_BITS)
    entries = materialize(
        tick_versions.select("symbol", block, day_of_ms("time_ms"), id_range)
        .toDF(*index.schema)
        .distinct()
    )
    affected_partitions = index.partitions_of(entries)
    index.append(
        entries.join(index.read(affected_partitions), entries.columns, "left_anti")
    )
    index.compact(affected_partitions)
    matching_entries = index.read(affected_partitions).join(
        entries, ["symbol", "id_block"], "left_semi"
    )
    return [row.day for row in matching_entries.select("day").distinct().collect()]


def absorb_pages(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Upsert ticks from a batch of parsed pages. Each tick stores its page ID, so older versions cannot overwrite it."""
    table = warehouse.table(PAGED_TICKS)
    tick_versions = admit_pages(warehouse, parsed).select(*PAGED_TICKS.columns)
    stored_ticks = table.read(_update_and_get_id_block_days(warehouse, tick_versions))
    table.apply(
        materialize(
            find_upsert_changes(
                stored_ticks,
                latest_tick_versions(tick_versions),
                TICK_KEY,
                keep_latest_by(DEDUP_ORDER),
            )
        ),
        TICK_KEY,
    )


def absorb_minute_ticks(warehouse: Warehouse, ticks: DataFrame) -> None:
    """Aggregate the unseen ticks in a validated batch, and update the affected per-minute totals."""
    minute_columns = {
        "minute_ms": floor_to("time_ms", MINUTE_MS),
        "tick_count": F.lit(1),
        "last_ms": F.col("time_ms"),
    }
    TICK_AGGREGATION.add(warehouse, ticks.withColumns(minute_columns))


def ingest_pages(
    warehouse: Warehouse, tick_pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of pages into ``live.paged_ticks``, deduplicating trades. Malformed pages are quarantined."""
    return start_stream(
        warehouse,
        PAGED_TICKS.name,
        parse_pages(tick_pages),
        partial(absorb_pages, warehouse),
        every,
    )


def track_minute_vwap(
    warehouse: Warehouse, ticks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the volume-weighted average price (VWAP) per symbol and minute in ``live.minute_vwap``."""
    stream_df = valid_ticks(ticks).select(*TICK_KEY, "time_ms", *AMOUNTS)
    return start_stream(
        warehouse,
        MINUTE_VWAP.name,
        stream_df,
        partial(absorb_minute_ticks, warehouse),
        every,
    )
