"""CSV swap extracts, stored as one row per line, and the load runs that landed them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.functions.text import parse_as
from fillgauge.functions.time import day_before, day_of
from fillgauge.operators.keyed import last_per_key
from fillgauge.schemas import SWAP_FIELDS, to_ddl

# Runs are applied in this order.
RUN_ORDER = ["ran_at", "run_id"]

_HEADER_PREFIX = next(iter(SWAP_FIELDS))
_TEXT_COLUMNS = {name: f"{name}_text" for name in SWAP_FIELDS}
_RECORD_DDL = to_ddl(dict.fromkeys([*_TEXT_COLUMNS.values(), "corrupt"], "string"))
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "corrupt"}

# from_csv treats this noncharacter as a record delimiter and would parse the rest of the line as the next record.
_RECORD_END = "\uffff"
_ESCAPE = "\ufffe"


def _escape_line(line: str) -> Column:
    line = F.replace(line, F.lit(_ESCAPE), F.lit(f"{_ESCAPE}0"))
    return F.replace(line, F.lit(_RECORD_END), F.lit(f"{_ESCAPE}1"))


def _typed(name: str, dtype: str) -> Column:
    if dtype != "string":
        return parse_as(F.col(_TEXT_COLUMNS[name]), dtype)
    text = F.replace(_TEXT_COLUMNS[name], F.lit(f"{_ESCAPE}1"), F.lit(_RECORD_END))
    return F.replace(text, F.lit(f"{_ESCAPE}0"), F.lit(_ESCAPE))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into swap fields. Malformed lines get a ``reason`` and keep their ``csv_line``.

    A line is malformed if it has the wrong field count, a field that does not match its type, or an empty key field.
    """
    records = lines.filter(~F.col("csv_line").startswith(_HEADER_PREFIX))
    # Wrap the parse in a generator so that downstream filters do not parse the line again.
    parsed = records.select(
        "*",
        F.inline(
            F.array(F.from_csv(_escape_line("csv_line"), _RECORD_DDL, _CSV_OPTIONS))
        ),
    )
    typed = parsed.withColumns(
        {name: _typed(name, dtype) for name, dtype in SWAP_FIELDS.items()}
    )

    reason = F.when(
        F.isnotnull("corrupt") | (F.col("csv_line") == ""), "wrong_field_count"
    )
    for name, dtype in SWAP_FIELDS.items():
        if dtype != "string":
            reason = reason.when(
                F.isnull(name) & F.isnotnull(_TEXT_COLUMNS[name]), f"unreadable_{name}"
            )
    reason = reason.when(F.isnull("tx_hash") | F.isnull("order_uid"), "missing_key")

    malformed_line = F.when(F.isnotnull("reason"), F.col("csv_line")).alias("csv_line")
    return typed.withColumn("reason", reason).select(
        "line_id", "run_id", *SWAP_FIELDS, "reason", malformed_line
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnull("reason")).drop("reason", "csv_line")


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("reason")).select(
        "line_id", "run_id", "csv_line", "reason"
    )


def with_run_day(runs: DataFrame) -> DataFrame:
    """Return each run with the ``day`` it loads."""
    return runs.select("run_id", "ran_at", day_before("logical_time").alias("day"))


def landed_runs(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the runs that landed at least one line, even just a header, with their ``day``. All other runs failed."""
    return with_run_day(runs).join(
        lines.select("run_id").distinct(), "run_id", "left_semi"
    )


def latest_runs_per_day(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the latest of the ``landed_runs`` for each day."""
    return last_per_key(landed_runs(runs, lines), ["day"], RUN_ORDER)


def filter_lines_to_run_day(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter valid ``lines`` to those that belong to one of ``runs`` and fall on the ``day`` that run loads."""
    return lines.withColumn("day", day_of("block_time")).join(
        runs, ["run_id", "day"], "left_semi"
    )
