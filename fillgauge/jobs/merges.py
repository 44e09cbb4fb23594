"""Upsert late-arriving and restated rows, appending inserts and rewriting only the data affected by updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.concurrency import run_concurrently
from fillgauge.functions.time import day_of_ms
from fillgauge.jobs.decoding import decode_lines, decode_pages
from fillgauge.jobs.staging import MARKET_RESULTS
from fillgauge.operators.keyed import (
    find_upsert_changes,
    last_per_key,
    keep_latest_by,
    join_old_and_new,
)
from fillgauge.plans.markets import MARKET_SWAP_KEY, score_market_swaps, score_markets
from fillgauge.schemas import SWAP_FIELDS, SWAP_KEY, TICK_KEY, TICK_VALUES
from fillgauge.scratch import materialize
from fillgauge.sinks.table import WriteLayout, TableSpec
from fillgauge.sinks.warehouse import SWAP_ORDER, TAPE, Warehouse
from fillgauge.sources.pages import latest_tick_versions
from fillgauge.sources.swaps import market_swaps
from fillgauge.sources.tables import read_tables

# Track each fill's source run and line so that merging an older extract later cannot overwrite newer values.
_LINEAGE_FIELDS = {"run_id": "bigint", "line_id": "bigint"}

FILLS = TableSpec(
    "raw",
    "fills",
    {**SWAP_FIELDS, **_LINEAGE_FIELDS},
    "block_time",
    SWAP_ORDER,
    WriteLayout.DISTINCT_RANGES,
)

# Relative tolerance above which a baseline price counts as changed.
PRICE_EPSILON = 1e-9


def _with_actions(df: DataFrame, changes: DataFrame, key_cols: list[str]) -> DataFrame:
    actions = changes.select(
        *key_cols,
        F.when(F.isnull("old"), "inserted").otherwise("updated").alias("action"),
    )
    return df.join(actions, key_cols, "left").fillna("unchanged", ["action"])


def merge_fills(warehouse: Warehouse, valid_lines: DataFrame) -> DataFrame:
    """Upsert the latest valid line per fill into the fills table and return the ``find_upsert_changes`` result."""
    table = warehouse.table(FILLS)
    latest = last_per_key(valid_lines, SWAP_KEY, list(_LINEAGE_FIELDS))
    changes = materialize(
        find_upsert_changes(
            table.read(), latest, SWAP_KEY, keep_latest_by(list(_LINEAGE_FIELDS))
        )
    )
    table.apply(changes, SWAP_KEY)
    return changes


def find_repairs(tape: DataFrame, page_ticks: DataFrame) -> DataFrame:
    """Return the ``find_upsert_changes`` result for merging ``page_ticks`` into ``tape``.

    ``page_ticks`` is the output of ``explode_page_ticks``. Fields missing from a page keep their stored values.
    """

    def coalesce_fields(old: Column, new: Column) -> Column:
        return F.struct(
            *(F.coalesce(new[name], old[name]).alias(name) for name in TICK_VALUES)
        )

    columns = [*TICK_KEY, *TICK_VALUES]
    return materialize(
        find_upsert_changes(
            tape.select(*columns),
            latest_tick_versions(page_ticks).select(*columns),
            TICK_KEY,
            coalesce_fields,
        )
    )


def find_changed_baselines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the swaps whose baseline differs between two scoring runs, with the old and new values."""
    aliases = {
        "baseline_ts": "baseline_ts",
        "baseline_price": "baseline_price",
        "improvement_bps": "bps",
    }
    timestamp_changed = ~F.col("old.baseline_ts").eqNullSafe(F.col("new.baseline_ts"))
    old_price = F.col("old.baseline_price")
    new_price = F.col("new.baseline_price")
    return (
        join_old_and_new(old, new, [*MARKET_SWAP_KEY, "trade_ts"], list(aliases))
        .filter(
            timestamp_changed
            | (F.abs(new_price - old_price) > PRICE_EPSILON * old_price)
        )
        .withColumns(
            {
                f"{side}_{alias}": F.col(side)[col]
                for side in ("old", "new")
                for col, alias in aliases.items()
            }
        )
        .drop("old", "new")
    )


def restate_results(
    warehouse: Warehouse,
    swaps: DataFrame,
    markets: DataFrame,
    tape: DataFrame,
    repairs: DataFrame,
) -> DataFrame:
    """Rescore the symbols and days affected by ``repairs`` and return the ``find_changed_baselines`` result.

    Works whether or not the repairs have been applied to ``tape``. Applying them afterwards is safest: if the job
    fails in between, the next run detects them again.
    """
    results = warehouse.table(MARKET_RESULTS)
    old_and_new_days = F.explode(
        F.array(day_of_ms("old.time_ms"), day_of_ms("new.time_ms"))
    ).alias("day")
    affected = materialize(
        repairs.select("symbol", old_and_new_days).dropna().distinct()
    )
    days = results.partitions_of(affected)

    def filter_affected(df: DataFrame, time_col: str) -> DataFrame:
        return df.withColumn("day", day_of_ms(time_col)).join(
            affected, affected.columns, "left_semi"
        )

    unchanged = (
        filter_affected(tape, "time_ms")
        .drop("day")
        .join(repairs, TICK_KEY, "left_anti")
    )
    repaired = unchanged.unionByName(repairs.select(*TICK_KEY, "new.*"))
    rescored = materialize(
        score_market_swaps(
            filter_affected(market_swaps(swaps, markets), "trade_ts"), repaired
        )
    )
    changed_baselines = materialize(
        find_changed_baselines(
            filter_affected(results.read(days), "trade_ts"), rescored
        )
    )
    results.upsert(rescored, affected, days)
    return changed_baselines


def swap_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Seed the fills table from the upstream swaps and upsert the extracts.

    The ``action`` column shows whether each fill was inserted, updated or unchanged, ignoring lineage fields.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    swaps, lines = read_tables(spark, data_dir, "swaps", "swap_exports")
    table = warehouse.table(FILLS)
    upstream = swaps.withColumns(dict.fromkeys(_LINEAGE_FIELDS, F.lit(None)))
    _, valid_lines = run_concurrently(
        spark, lambda: table.seed(upstream), lambda: decode_lines(warehouse, lines)
    )
    is_unchanged = (
        F.col("old")
        .dropFields(*_LINEAGE_FIELDS)
        .eqNullSafe(F.col("new").dropFields(*_LINEAGE_FIELDS))
    )
    changes = merge_fills(warehouse, valid_lines).filter(~is_unchanged)
    output_cols = [
        *SWAP_KEY,
        "block_time",
        "units_sold",
        "units_bought",
        "usd_value",
        "surplus_usd",
        "run_id",
    ]
    return _with_actions(table.read().select(*output_cols), changes, SWAP_KEY)


def tick_repair_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Seed the tape table and upsert repairs from the landed pages.

    The ``action`` column shows whether each tick was inserted, updated or unchanged.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    ticks, pages = read_tables(spark, data_dir, "ticks", "tick_pages")
    tape = warehouse.table(TAPE)
    _, page_ticks = run_concurrently(
        spark, lambda: tape.seed(ticks), lambda: decode_pages(warehouse, pages)
    )
    repairs = find_repairs(tape.read(), page_ticks)
    tape.apply(repairs, TICK_KEY)
    return _with_actions(tape.read().drop("day"), repairs, TICK_KEY)


def restate_after_repair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Seed all market results, restate them for ticks added or corrected by pages, and return the changed baselines."""
    warehouse = warehouse or Warehouse.scratch(spark)
    swaps, ticks, markets, pages = read_tables(
        spark, data_dir, "swaps", "ticks", "markets", "tick_pages"
    )
    _, repairs = run_concurrently(
        spark,
        lambda: warehouse.table(MARKET_RESULTS).seed(
            score_markets(swaps, ticks, markets)
        ),
        lambda: find_repairs(
            ticks.dropDuplicates(TICK_KEY), decode_pages(warehouse, pages)
        ),
    )
    return restate_results(warehouse, swaps, markets, ticks, repairs)
