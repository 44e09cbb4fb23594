"""CSV reports for consumers that do not use Spark."""

from pyspark.sql import DataFrame

from fillgauge.sources.landed import CSV_DIALECT, CSV_READ_OPTIONS


def publish_csv(report: DataFrame, folder: str, partition_col: str) -> DataFrame:
    """Write ``report`` to ``folder`` with dynamic partition overwrite, then read back all partitions."""
    writer = report.hint("rebalance").write.partitionBy(partition_col).mode("overwrite")
    writer.options(**CSV_DIALECT, partitionOverwriteMode="dynamic").csv(folder)
    return (
        report.sparkSession.read.schema(report.schema)
        .options(**CSV_READ_OPTIONS)
        .csv(folder)
        .select(*report.columns)
    )
