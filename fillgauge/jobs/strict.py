"""Load extracts all or nothing, enforcing a primary key constraint on the order."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.jobs.decoding import EXPORTED_SWAPS, decode_lines
from fillgauge.periods import Period
from fillgauge.schemas import SWAP_FIELDS, to_ddl
from fillgauge.sinks.table import Table, TableSpec
from fillgauge.sinks.warehouse import MALFORMED_LINES, SWAP_ORDER, Warehouse
from fillgauge.sources.exports import RUN_ORDER, with_run_day, filter_lines_to_run_day
from fillgauge.sources.tables import read_tables

ORDERS = TableSpec("raw", "orders", SWAP_FIELDS, time="block_time", order=SWAP_ORDER)

OUTCOME_FIELDS = {
    "run_id": "bigint",
    "day": "date",
    "batch_rows": "bigint",
    "bad_lines": "bigint",
    "repeated_keys": "bigint",
    "stored_keys": "bigint",
    "status": "string",
    "table_rows": "bigint",
}


def compute_batch_stats(
    runs: DataFrame, lines: DataFrame, valid: DataFrame, malformed: DataFrame
) -> DataFrame:
    """Compute the per-run counts that do not depend on the target table, in a single pass over all runs."""
    run_stats = with_run_day(runs)
    order_counts = (
        filter_lines_to_run_day(valid, run_stats).groupBy("run_id", "order_uid").count()
    )
    for counts in (
        lines.groupBy("run_id").agg(F.count("*").alias("lines")),
        malformed.groupBy("run_id").agg(F.count("*").alias("bad_lines")),
        order_counts.groupBy("run_id").agg(
            F.sum("count").alias("batch_rows"),
            F.count_if(F.col("count") > 1).alias("repeated_keys"),
        ),
    ):
        run_stats = run_stats.join(counts, "run_id", "left")
    return run_stats.fillna(0)


def _count_stored_orders(table: Table, days: list[date], batch: DataFrame) -> int:
    return (
        table.read(days).join(batch.select("order_uid").distinct(), "order_uid").count()
    )


def validate_and_load_batches(
    warehouse: Warehouse, runs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Replay the full history of ``runs`` in order and return one row of ``OUTCOME_FIELDS`` per run.

    A batch overwrites its day partition only if it has no malformed lines, no duplicate orders, and no orders already
    stored in another partition. The last check depends on earlier runs, so runs are processed sequentially. Batch rows
    are never collected to the driver.
    """
    table = warehouse.table(ORDERS)
    exported = warehouse.table(EXPORTED_SWAPS)
    valid = decode_lines(warehouse, lines)
    exported.replace(valid)
    run_stats = (
        compute_batch_stats(runs, lines, valid, warehouse.table(MALFORMED_LINES).read())
        .orderBy(*RUN_ORDER)
        .collect()
    )

    outcomes = []
    row_counts_by_day = {}
    for run in run_stats:
        batch = exported.read([run.run_id]).filter(
            Period.of_days(run.day).holds_time("block_time")
        )
        other_days = [
            day
            for day, row_count in row_counts_by_day.items()
            if row_count and day != run.day
        ]
        stored_keys = (
            _count_stored_orders(table, other_days, batch)
            if run.batch_rows and other_days
            else 0
        )
        if not run.lines:
            status = "missing"
        elif run.bad_lines or run.repeated_keys or stored_keys:
            status = "rejected"
        else:
            status = "loaded"
            table.replace(batch, [run.day])
            row_counts_by_day[run.day] = run.batch_rows
        outcomes.append(
            dict(
                run.asDict(),
                stored_keys=stored_keys,
                status=status,
                table_rows=sum(row_counts_by_day.values()),
            )
        )
    columns = {name: [outcome[name] for outcome in outcomes] for name in OUTCOME_FIELDS}
    return warehouse.spark.createDataFrame(pa.table(columns), to_ddl(OUTCOME_FIELDS))


def strict_batch_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each run's extract all or nothing, and report its load status and validation counts."""
    runs, lines = read_tables(spark, data_dir, "load_runs", "swap_exports")
    return validate_and_load_batches(warehouse or Warehouse.scratch(spark), runs, lines)
