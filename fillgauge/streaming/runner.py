"""Shared helpers for streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillgauge.functions.columns import ColumnOrName, as_column
from fillgauge.functions.time import HOUR_MS, day_of_ms
from fillgauge.periods import Period
from fillgauge.scratch import materialize, scope
from fillgauge.sinks.warehouse import Warehouse


def covering_hour_ranges(
    df: DataFrame, time_ms: ColumnOrName, padding_ms: int = 0
) -> list[Period | None]:
    """Return the whole hours within ``padding_ms`` of any timestamp, as contiguous ranges for ``Table.read_period``.

    Collects one value per hour to the driver. Timestamps with no valid date map to ``None``.
    """
    time_ms = F.when(day_of_ms(time_ms).isNotNull(), as_column(time_ms))
    covered_hours = F.sequence(
        F.floor((time_ms - padding_ms) / HOUR_MS),
        F.floor((time_ms + padding_ms) / HOUR_MS),
    )
    hours = {
        hour
        for (hour,) in df.select(F.explode_outer(covered_hours)).distinct().collect()
    }
    valid_hours = sorted(hours - {None})
    starts = [hour * HOUR_MS for hour in valid_hours if hour - 1 not in hours]
    ends = [(hour + 1) * HOUR_MS for hour in valid_hours if hour + 1 not in hours]
    return [*map(Period.of_ms, starts, ends), *(hours & {None})]


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that materializes each micro-batch of ``stream_df`` and passes it to ``process_batch``.

    The checkpoint is stored in the warehouse under ``name``, so a restarted query resumes where it stopped and may
    replay its last batch. If ``every`` sets a trigger interval, such as ``"1 minute"``, the query keeps running;
    otherwise it stops after processing all available data.
    """
    spark = warehouse.spark

    def handle_batch(batch: DataFrame, _: int) -> None:
        with scope(spark):
            process_batch(materialize(batch, spark))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=warehouse.folder("streams", name))
