"""Table maintenance jobs: setup, schema migration, data layout and deletion."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.concurrency import run_concurrently
from fillgauge.functions.time import day_label, epoch_ms
from fillgauge.jobs.migrations import as_raw_swaps, migrate
from fillgauge.periods import Period
from fillgauge.rules import WETH_USDC, Pair
from fillgauge.schemas import INPUT_SCHEMAS, SWAP_KEY
from fillgauge.sinks.table import WriteLayout, Table, TableSpec
from fillgauge.sinks.warehouse import RAW_SWAPS, RAW_TICKS, STAGING, TAPE, Warehouse
from fillgauge.sources.swaps import extract_swaps
from fillgauge.sources.tables import read_table, read_tables
from fillgauge.sources.ticks import pair_ticks

# Unmodified inputs, including duplicates.
ARCHIVED_SWAPS = TableSpec(
    "archive",
    "swaps",
    INPUT_SCHEMAS["swaps"],
    time="block_time",
    layout=WriteLayout.AS_ARRIVED,
)
ARCHIVED_TICKS = TableSpec(
    "archive",
    "ticks",
    INPUT_SCHEMAS["ticks"],
    time="time_ms",
    layout=WriteLayout.AS_ARRIVED,
)

DEFAULT_DELETE_START = datetime(2024, 2, 28, 18, 30, tzinfo=UTC)
DEFAULT_DELETE_END = datetime(2024, 3, 1, tzinfo=UTC)


def create_missing_tables(warehouse: Warehouse) -> list[Table]:
    """Create the raw and staging tables if they do not exist. Existing rows are never modified."""
    return [warehouse.table(spec) for spec in (RAW_SWAPS, RAW_TICKS, STAGING)]


def purge(warehouse: Warehouse, period: Period) -> None:
    """Delete ``period`` from the raw and staging tables, downstream first to avoid orphaned results."""
    for table in reversed(create_missing_tables(warehouse)):
        table.delete_period(period)


def import_swaps(
    warehouse: Warehouse, swaps: DataFrame, pair: Pair = WETH_USDC
) -> None:
    """Append the pair's fills not yet in the raw table. Unlike a daily load, this keeps every fill of an order."""
    warehouse.table(RAW_SWAPS).append_new(
        as_raw_swaps(warehouse, extract_swaps(swaps, pair=pair)), SWAP_KEY
    )


def import_ticks(
    warehouse: Warehouse, ticks: DataFrame, pair: Pair = WETH_USDC
) -> None:
    """Append the ticks for the pair's symbol that are not yet in the raw table."""
    warehouse.table(RAW_TICKS).append_new(
        pair_ticks(ticks, pair).distinct(), ["tick_id"]
    )


def describe(table: Table) -> DataFrame:
    """Return one row with the table's layer, name, stored columns and row count."""
    df = table.read().drop(table.spec.partition)
    return df.agg(
        F.lit(table.spec.layer).alias("layer"),
        F.lit(table.spec.name).alias("table_name"),
        F.lit(",".join(sorted(df.columns))).alias("column_names"),
        F.count("*").alias("row_count"),
    )


def _time_range_aggs(time_ms: Column) -> list[Column]:
    return [F.min(time_ms).alias("first_ms"), F.max(time_ms).alias("last_ms")]


def warehouse_setup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the raw and staging tables, import the WETH/USDC history, then rerun setup and describe the tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    create_missing_tables(warehouse)
    swaps, ticks = read_tables(spark, data_dir, "swaps", "ticks")
    run_concurrently(
        spark,
        partial(import_swaps, warehouse, swaps),
        partial(import_ticks, warehouse, ticks),
    )
    return reduce(DataFrame.union, map(describe, create_missing_tables(warehouse)))


def raw_schema_migration(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    to_version: int = len(RAW_SWAPS.revisions),
    pair: Pair = WETH_USDC,
) -> DataFrame:
    """Migrate the raw swaps to exact fees and numeric atoms, and return them with their ``schema_version``.

    An empty table is first backfilled with the pair's history, which allows a dry run.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    swaps = read_table(spark, data_dir, "swaps")
    if not warehouse.table(RAW_SWAPS).has_files():
        import_swaps(warehouse, swaps, pair)
    migrate(warehouse, swaps, to_version)
    migrated = warehouse.table(RAW_SWAPS).read().drop("day")
    return migrated.withColumn("schema_version", F.lit(warehouse.version(RAW_SWAPS)))


def tick_time_layout(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write deduplicated ticks partitioned by day and sorted by time, and summarise them per symbol and day."""
    tape = (warehouse or Warehouse.scratch(spark)).table(TAPE)
    tape.replace(read_table(spark, data_dir, "ticks"))
    daily_stats = (
        tape.read()
        .groupBy("symbol", "day")
        .agg(
            F.count("*").alias("tick_count"),
            F.min("tick_id").alias("min_tick_id"),
            F.max("tick_id").alias("max_tick_id"),
            *_time_range_aggs(F.col("time_ms")),
            F.sum("qty").alias("qty"),
            F.sum("quote_qty").alias("quote_qty"),
        )
    )
    return daily_stats.withColumn("day", day_label("day"))


def delete_time_window(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: datetime = DEFAULT_DELETE_START,
    end: datetime = DEFAULT_DELETE_END,
) -> DataFrame:
    """Archive swaps and ticks, delete archived rows in ``[start, end)``, and summarise the remaining rows per day."""
    warehouse = warehouse or Warehouse.scratch(spark)

    def delete_and_summarise(table: Table, time_ms: Column) -> DataFrame:
        table.seed(read_table(spark, data_dir, table.spec.name))
        table.delete_period(Period(start, end))
        by_day = table.read().groupBy(F.lit(table.spec.name).alias("table_name"), "day")
        return by_day.agg(
            F.count("*").alias("row_count"), *_time_range_aggs(time_ms)
        ).withColumn("day", day_label("day"))

    swap_stats, tick_stats = run_concurrently(
        spark,
        partial(
            delete_and_summarise,
            warehouse.table(ARCHIVED_SWAPS),
            epoch_ms("block_time"),
        ),
        partial(
            delete_and_summarise, warehouse.table(ARCHIVED_TICKS), F.col("time_ms")
        ),
    )
    return swap_stats.union(tick_stats)
