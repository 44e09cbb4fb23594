"""Load swaps from each run's landed extracts. Late-arriving data is picked up when a later run reloads its day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.concurrency import run_concurrently
from fillgauge.functions.time import day_of_ms
from fillgauge.jobs.daily import store
from fillgauge.jobs.decoding import decode_lines, decode_pages_for
from fillgauge.jobs.migrations import as_raw_swaps
from fillgauge.jobs.staging import stage_from_raw
from fillgauge.operators.keyed import first_per_key, last_per_key
from fillgauge.periods import Period
from fillgauge.plans.pair import headline
from fillgauge.rules import CLASSIC, WETH_USDC, Pair
from fillgauge.schemas import SWAP_FIELDS, SWAP_KEY
from fillgauge.scratch import materialize
from fillgauge.sinks.table import WriteLayout, TableSpec
from fillgauge.sinks.warehouse import (
    RAW_SWAPS,
    RAW_TICKS,
    STAGING,
    SWAP_ORDER,
    Warehouse,
)
from fillgauge.sources.exports import (
    with_run_day,
    filter_lines_to_run_day,
    latest_runs_per_day,
)
from fillgauge.sources.pages import DEDUP_ORDER, id_block
from fillgauge.sources.swaps import extract_swaps, matches_pair
from fillgauge.sources.tables import read_tables

APPLIED_RUNS = TableSpec("control", "applied_runs", {"run_id": "bigint"})
PAIR_FILLS = TableSpec(
    "raw",
    "pair_fills",
    {**SWAP_FIELDS, "run_id": "bigint"},
    "block_time",
    SWAP_ORDER,
    WriteLayout.RANGES,
)


def get_ticks_as_of_runs(page_ticks: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the deduplicated ticks for each run's ``day``, using only the pages fetched by the time it ran."""
    ticks = page_ticks.withColumn("id_block", id_block("tick_id"))
    run_blocks = materialize(
        ticks.select("id_block", day_of_ms("time_ms").alias("day"))
        .distinct()
        .join(runs, "day")
    )
    as_of_ticks = ticks.join(run_blocks, "id_block").filter(
        F.col("fetched_at") <= F.col("ran_at")
    )
    return last_per_key(as_of_ticks, ["day", "tick_id"], DEDUP_ORDER).filter(
        day_of_ms("time_ms") == F.col("day")
    )


def replay_runs(
    warehouse: Warehouse,
    runs: DataFrame,
    lines: DataFrame,
    pages: DataFrame,
    pair: Pair = WETH_USDC,
) -> list[date]:
    """Replay the history of ``runs`` into the raw and staging tables and return the days that changed.

    Each run overwrites its entire day partition, so only the latest successful run per day matters and all days load
    in one plan. Runs are marked as applied last. Days whose run is already applied are skipped; all others are fully
    reloaded.
    """
    applied_runs = warehouse.table(APPLIED_RUNS)
    pending = materialize(
        latest_runs_per_day(runs, lines).join(
            applied_runs.read(), ["day", "run_id"], "left_anti"
        )
    )
    days = applied_runs.partitions_of(pending)
    if not days:
        return days
    runs_for_pending_days = with_run_day(runs).filter(F.col("day").isin(days))
    pair_pages = pages.filter(F.col("symbol") == pair.symbol)
    valid_lines, page_ticks = run_concurrently(
        warehouse.spark,
        lambda: decode_lines(
            warehouse, lines.join(runs_for_pending_days, "run_id", "left_semi")
        ),
        lambda: decode_pages_for(
            warehouse, pair_pages, Period.of_days(min(days), max(days))
        ),
    )
    swaps = first_per_key(
        filter_lines_to_run_day(valid_lines.filter(matches_pair(pair)), pending),
        ["day", "order_uid"],
        ["line_id"],
    )
    batch = [
        (RAW_SWAPS, as_raw_swaps(warehouse, swaps)),
        (RAW_TICKS, get_ticks_as_of_runs(page_ticks, pending)),
    ]
    store(warehouse, batch, days)
    stage_from_raw(warehouse, days, pair)
    applied_runs.replace(pending)
    return days


def summarise_days(warehouse: Warehouse, pair: Pair = WETH_USDC) -> DataFrame:
    """Return the run id, raw and staging row counts, and headline metric for each replayed day."""
    summary = warehouse.table(APPLIED_RUNS).read()
    for spec, aggregations in (
        (RAW_SWAPS, [F.count("*").alias("swap_rows")]),
        (RAW_TICKS, [F.count("*").alias("tick_rows")]),
        (STAGING, [F.count("*").alias("staging_rows"), headline(CLASSIC, pair)]),
    ):
        summary = summary.join(
            warehouse.table(spec).read().groupBy("day").agg(*aggregations),
            "day",
            "left",
        )
    return summary.fillna(0, ["swap_rows", "tick_rows", "staging_rows"])


def reload_exported_days(
    warehouse: Warehouse, runs: DataFrame, lines: DataFrame, pair: Pair = WETH_USDC
) -> None:
    """Overwrite each day partition of the pair's fills with its latest extract. An extract with no fills clears it."""
    table = warehouse.table(PAIR_FILLS)
    latest_runs = materialize(latest_runs_per_day(runs, lines))
    valid_lines = decode_lines(
        warehouse, lines.join(latest_runs, "run_id", "left_semi")
    )
    fills = last_per_key(
        filter_lines_to_run_day(valid_lines.filter(matches_pair(pair)), latest_runs),
        ["day", *SWAP_KEY],
        ["line_id"],
    )
    table.replace(fills, table.partitions_of(latest_runs))


def scheduled_run_replay(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the history of scheduled runs, reruns and backfills, and summarise the resulting tables by day."""
    warehouse = warehouse or Warehouse.scratch(spark)
    replay_runs(
        warehouse,
        *read_tables(spark, data_dir, "load_runs", "swap_exports", "tick_pages")
    )
    return summarise_days(warehouse)


def replace_exported_days(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Seed from the upstream WETH/USDC swaps and reload every exported day. ``run_id`` is each row's source run."""
    warehouse = warehouse or Warehouse.scratch(spark)
    swaps, runs, lines = read_tables(
        spark, data_dir, "swaps", "load_runs", "swap_exports"
    )
    table = warehouse.table(PAIR_FILLS)
    table.seed(extract_swaps(swaps).withColumn("run_id", F.lit(None)))
    reload_exported_days(warehouse, runs, lines)
    return table.read().select(
        *SWAP_KEY, "block_time", "units_sold", "units_bought", "usd_value", "run_id"
    )
