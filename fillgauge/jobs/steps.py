"""Standalone warehouse read and write steps for manually loading or inspecting a single table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fillgauge.jobs.upkeep import import_swaps, import_ticks
from fillgauge.periods import DEFAULT_LOGICAL_TIME, Period
from fillgauge.plans.pair import score_pair
from fillgauge.rules import WETH_USDC, Pair
from fillgauge.schemas import SWAP_KEY
from fillgauge.sinks.warehouse import RAW_SWAPS, RAW_TICKS, STAGING, Warehouse
from fillgauge.sources.tables import read_table, read_tables


def append_raw(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pair: Pair = WETH_USDC,
) -> DataFrame:
    """Append the pair's missing fills to the raw table without overwriting any partition, and return the table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    import_swaps(warehouse, read_table(spark, data_dir, "swaps"), pair)
    return warehouse.table(RAW_SWAPS).read().drop("day")


def insert_select(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pair: Pair = WETH_USDC,
) -> DataFrame:
    """Insert scored swaps with new trade timestamps into staging, keeping existing rows, and return the table."""
    staging = (warehouse or Warehouse.scratch(spark)).table(STAGING)
    scored = score_pair(
        *read_tables(spark, data_dir, "swaps", "ticks"), pair=pair
    ).drop(*SWAP_KEY)
    staging.insert(scored.join(staging.read(), "trade_ts", "left_anti"))
    return staging.read().select("day", *STAGING.columns)


def table_scan(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    logical_time: datetime = DEFAULT_LOGICAL_TIME,
    pair: Pair = WETH_USDC,
) -> DataFrame:
    """Import the pair's ticks into the raw table and read only the partition for the day before ``logical_time``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    import_ticks(warehouse, read_table(spark, data_dir, "ticks"), pair)
    return (
        warehouse.table(RAW_TICKS)
        .read_period(Period.day_before(logical_time))
        .drop("day")
    )
