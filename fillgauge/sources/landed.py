"""Readers for landed swap and tick text files. Malformed records fail the read instead of being silently dropped."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.schemas import INPUT_SCHEMAS, TICK_JSON_NAMES, Schema, to_ddl
from fillgauge.scratch import materialize
from fillgauge.sources.pages import with_parsed_ticks

# Quotes are escaped by doubling, whitespace is preserved, and timestamps without a time zone are UTC.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# Spark reads every empty field as null. A null sentinel that never occurs in the data preserves quoted empty strings.
CSV_READ_OPTIONS = {**CSV_DIALECT, "nullValue": uuid.uuid4().hex}


def _require(condition: Column, expected: str) -> Column:
    """Return a predicate that keeps all rows but fails the job if any row violates ``condition``."""
    error_message = F.concat(
        F.lit(f"MALFORMED_RECORD: expected {expected} in "), "_metadata.file_path"
    )
    return F.assert_true(condition, error_message).isNull()


def read_swap_files(
    spark: SparkSession, folder: str, schema: Schema = INPUT_SCHEMAS["swaps"]
) -> DataFrame:
    """Validate and load CSV files whose headers match the columns of ``schema``.

    Spark only parses the fields and rows that a query needs, so the files are read in full once and materialized.
    """
    reader = spark.read.schema(to_ddl(schema)).options(
        **CSV_READ_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    has_key = F.isnotnull("tx_hash") & F.isnotnull("order_uid")
    return materialize(
        reader.csv(folder).filter(_require(has_key, "a transaction and an order"))
    )


def read_tick_files(spark: SparkSession, folder: str, symbol: str) -> DataFrame:
    """Validate and load the JSON files in partition ``symbol=<symbol>``. Each line is a tick or an array of ticks."""
    lines = spark.read.text(folder)
    line = F.col("value")
    lines = lines.withColumn(
        "symbol",
        (F.col("symbol") if "symbol" in lines.columns else F.lit(None)).cast("string"),
    )
    json_array = F.when(line.rlike(r"^\s*\["), line).otherwise(
        F.concat(F.lit("["), line, F.lit("]"))
    )
    parsed = with_parsed_ticks(
        lines.filter((F.col("symbol") == symbol) & line.rlike(r"\S")), json_array
    )
    valid = parsed.filter(
        _require(
            F.forall("ticks", lambda tick: tick["id"].isNotNull()),
            "sound ticks with ids",
        )
    )
    fields = (F.col(field).alias(name) for name, field in TICK_JSON_NAMES.items())
    return (
        materialize(valid.select("symbol", "ticks"))
        .select("symbol", F.inline("ticks"))
        .select("symbol", *fields)
    )
