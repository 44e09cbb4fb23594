"""Streaming jobs that score swaps as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillgauge.concurrency import run_concurrently
from fillgauge.functions.time import day_of_ms, epoch_ms, floor_to
from fillgauge.operators.band import find_baselines
from fillgauge.operators.keyed import find_upsert_changes
from fillgauge.operators.narrowing import prefilter_by_keys, split_by_bloom_filter
from fillgauge.periods import Period, covered_days
from fillgauge.plans.baselines import find_nearest_baselines, score_against_baselines
from fillgauge.plans.markets import MARKET_SWAP_KEY, SCORED_SCHEMA
from fillgauge.plans.pair import (
    first_per_timestamp,
    headline,
    filter_by_side_rule,
    score_trades,
    timestamped_swaps,
)
from fillgauge.rules import CLASSIC, CORRECTED, WETH_USDC, Pair
from fillgauge.schemas import INPUT_SCHEMAS, SWAP_KEY, TICK_KEY
from fillgauge.scratch import materialize
from fillgauge.sinks.table import WriteLayout, Table, TableSpec, shard_by_hour
from fillgauge.sinks.warehouse import STAGING, Warehouse
from fillgauge.sources.swaps import TOKENS, market_swaps, valid_swaps, with_market
from fillgauge.sources.ticks import AMOUNTS, pair_ticks, valid_ticks
from fillgauge.streaming.runner import covering_hour_ranges, start_stream

_WINDOW_MS = CORRECTED.tolerance_ms
_SWAP_SCHEMA = {
    name: INPUT_SCHEMAS["swaps"][name]
    for name in (*SWAP_KEY, "block_time", *TOKENS, "units_bought", "units_sold")
}
_TICK_SCHEMA = {
    name: INPUT_SCHEMAS["ticks"][name] for name in (*TICK_KEY, "time_ms", *AMOUNTS)
}
_MATCH_COLUMNS = [
    *MARKET_SWAP_KEY,
    "trade_ts",
    "trade_price",
    "baseline_ts",
    "baseline_price",
    "improvement_bps",
]

# Swaps with the same symbol and trade time share a baseline.
_TRADE_TIME_KEY = ["symbol", "trade_ts"]

# All rows ingested so far. Matching deduplicates them, so it is safe to append a replayed batch after a restart.
ARRIVED_SWAPS = TableSpec(
    "state",
    "arrived_swaps",
    _SWAP_SCHEMA,
    "block_time",
    ["block_time"],
    WriteLayout.AS_ARRIVED,
)
ARRIVED_TICKS = TableSpec(
    "state",
    "arrived_ticks",
    _TICK_SCHEMA,
    "time_ms",
    ["time_ms"],
    WriteLayout.AS_ARRIVED,
)

MATCHES = TableSpec(
    "live",
    "matches",
    {name: SCORED_SCHEMA[name] for name in _MATCH_COLUMNS},
    "trade_ts",
    shard=shard_by_hour("trade_ts"),
)
DAILY_FIGURES = TableSpec(
    "live",
    "daily_figures",
    {
        "staging_rows": "bigint",
        "matched": "bigint",
        "weighted_price_improvement": "double",
    },
)


def trading(swaps: DataFrame, ticks: DataFrame) -> DataFrame:
    """Union valid swaps and ticks, wrapping each row in a ``swap`` or ``tick`` struct column."""
    swap_rows = valid_swaps(swaps).select(F.struct(*_SWAP_SCHEMA).alias("swap"))
    return swap_rows.unionByName(
        valid_ticks(ticks).select(F.struct(*_TICK_SCHEMA).alias("tick")),
        allowMissingColumns=True,
    )


def _find_affected_trade_times(
    swaps: DataFrame, new_swaps: DataFrame, new_ticks: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return a slight superset of the trade times that have a new swap or are near a new tick of the same symbol.

    ``swaps`` must include ``new_swaps``. ``is_old`` flags trade times that have previously ingested swaps.
    """

    def get_trade_times(df: DataFrame, weight: int) -> DataFrame:
        trade_times = with_market(df, markets).select(
            "symbol", epoch_ms("block_time").alias("trade_ts")
        )
        return trade_times.withColumns(
            {"slot": floor_to("trade_ts", _WINDOW_MS), "weight": F.lit(weight)}
        )

    new_trade_times = get_trade_times(new_swaps, -1)
    time_ms = F.col("time_ms")
    covered_slots = F.sequence(
        floor_to(time_ms - _WINDOW_MS, _WINDOW_MS),
        time_ms + _WINDOW_MS,
        F.lit(_WINDOW_MS),
    )
    tick_slots = new_ticks.filter(day_of_ms(time_ms).isNotNull()).select(
        "symbol", F.explode(covered_slots)
    )
    affected = prefilter_by_keys(
        get_trade_times(swaps, 1),
        new_trade_times.select("symbol", "slot").union(tick_slots),
    )
    return (
        affected.union(new_trade_times)
        .groupBy(*_TRADE_TIME_KEY)
        .agg((F.sum("weight") > 0).alias("is_old"))
    )


def _find_changed_baselines(
    stored_matches: DataFrame, trade_times: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Return the ``baselines`` of previously seen ``trade_times`` that differ from those in ``stored_matches``."""
    stored_baselines = stored_matches.select(*baselines.columns).distinct()
    current_baselines = baselines.join(
        trade_times.filter("is_old"), _TRADE_TIME_KEY, "left_semi"
    )
    return find_upsert_changes(
        stored_baselines, current_baselines, _TRADE_TIME_KEY
    ).select(*_TRADE_TIME_KEY, "new.*")


def absorb_trading(warehouse: Warehouse, markets: DataFrame, batch: DataFrame) -> None:
    """Store a micro-batch of ``trading`` rows and score the affected swaps.

    Key columns make up most of a swap's size, so baselines are computed and compared per symbol and trade time. A swap
    is shuffled only when it is new or its baseline has changed.
    """
    hour_ranges = covering_hour_ranges(
        batch, F.coalesce("tick.time_ms", epoch_ms("swap.block_time")), _WINDOW_MS
    )
    if not hour_ranges:
        return
    swaps_table, ticks_table, matches_table = map(
        warehouse.table, (ARRIVED_SWAPS, ARRIVED_TICKS, MATCHES)
    )
    new_swaps, new_ticks = (
        batch.filter(F.isnotnull(kind)).select(f"{kind}.*") for kind in ("swap", "tick")
    )

    def append_and_compact(table: Table, df: DataFrame) -> None:
        table.append(df)
        table.compact(covered_days(hour_ranges))

    run_concurrently(
        warehouse.spark,
        partial(append_and_compact, swaps_table, new_swaps),
        partial(append_and_compact, ticks_table, new_ticks),
    )
    swaps = swaps_table.read_period(*hour_ranges)
    stored_matches = matches_table.read_period(*hour_ranges)
    trade_times = materialize(
        _find_affected_trade_times(swaps, new_swaps, new_ticks, markets)
    )
    ticks = ticks_table.read_period(
        *covering_hour_ranges(trade_times, "trade_ts", _WINDOW_MS)
    )
    baselines = materialize(find_nearest_baselines(trade_times, ticks, _WINDOW_MS))
    changed_baselines, existing_keys = run_concurrently(
        warehouse.spark,
        partial(
            materialize, _find_changed_baselines(stored_matches, trade_times, baselines)
        ),
        partial(
            materialize,
            prefilter_by_keys(
                stored_matches.select(*MARKET_SWAP_KEY), new_swaps.select(*SWAP_KEY)
            ),
        ),
    )

    # When a baseline changes, rewrite all matches for that symbol and trade time, including new swaps.
    if days := matches_table.partitions_of(changed_baselines):
        changed_keys = changed_baselines.select(*_TRADE_TIME_KEY)
        rescored = score_against_baselines(
            prefilter_by_keys(market_swaps(swaps, markets), changed_keys),
            changed_baselines,
        )
        matches_table.upsert(materialize(rescored), changed_keys, days)

    possible_duplicates, unseen_swaps = split_by_bloom_filter(
        market_swaps(new_swaps, markets), existing_keys
    )
    swaps_to_insert = unseen_swaps.unionByName(
        possible_duplicates.join(existing_keys, MARKET_SWAP_KEY, "left_anti")
    )
    matches_table.append(
        score_against_baselines(
            swaps_to_insert,
            baselines.join(changed_baselines, _TRADE_TIME_KEY, "left_anti"),
        )
    )
    matches_table.compact(covered_days(hour_ranges))


def absorb_first_swaps(
    warehouse: Warehouse, tape: DataFrame, pair: Pair, firsts: DataFrame
) -> None:
    """Upsert or delete the staging row for each timestamp in ``firsts``, and recompute metrics for the affected days."""
    staging = warehouse.table(STAGING)
    days = staging.partitions_of(firsts)
    if not days:
        return
    buys = filter_by_side_rule(firsts, CLASSIC, pair)
    ticks = pair_ticks(tape, pair).filter(
        Period.of_days(min(days), max(days)).holds_ms("time_ms")
    )
    scored = score_trades(buys, find_baselines(buys, ticks, CLASSIC), CLASSIC, pair)
    staging.upsert(materialize(scored), firsts.select("trade_ts"), days)
    metrics = (
        F.count("*").alias("staging_rows"),
        F.count("baseline_ts").alias("matched"),
        headline(CLASSIC, pair),
    )
    warehouse.table(DAILY_FIGURES).replace(
        staging.read(days).groupBy("day").agg(*metrics), days
    )


def match_streams(
    warehouse: Warehouse,
    swaps: DataFrame,
    ticks: DataFrame,
    markets: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``live.matches``, scoring each streamed swap against the nearest streamed price point within ten seconds."""
    process_batch = partial(absorb_trading, warehouse, markets)
    return start_stream(
        warehouse, MATCHES.name, trading(swaps, ticks), process_batch, every
    )


def track_daily_improvement(
    warehouse: Warehouse,
    swaps: DataFrame,
    tape: DataFrame,
    every: str | None = None,
    pair: Pair = WETH_USDC,
) -> StreamingQuery:
    """Maintain the staging table and ``live.daily_figures`` from a swap stream and the full tick history in ``tape``.

    Only the first swap of each block is kept in state, so state grows with elapsed time rather than swap volume.
    """
    first_swaps = first_per_timestamp(timestamped_swaps(swaps, pair))
    process_batch = partial(absorb_first_swaps, warehouse, tape, pair)
    return start_stream(
        warehouse, DAILY_FIGURES.name, first_swaps, process_batch, every
    )
