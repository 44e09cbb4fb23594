"""Readers for the input tables, each stored as a Parquet file or directory under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from fillgauge.schemas import INPUT_SCHEMAS, to_ddl


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_trading_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the swaps, ticks and markets tables, in the argument order that most analyses expect."""
    return read_tables(spark, data_dir, "swaps", "ticks", "markets")


def stream_table(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream the Parquet files arriving in ``source_dir`` with the declared schema of ``table_name``."""
    return (
        spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table_name]))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
