"""Factories for input rows (as dictionaries) and tables. All addresses, hashes and prices are synthetic."""

import csv
import io
import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fillgauge.schemas import AMOUNT_TYPE, INPUT_SCHEMAS, SWAP_FIELDS, TICK_JSON_NAMES

# Times are given as millisecond offsets from the start of this day.
DAY = date(2024, 2, 29)
MIDNIGHT = datetime(2024, 2, 29, tzinfo=UTC)
MIDNIGHT_MS = int(MIDNIGHT.timestamp()) * 1000
# MIDNIGHT in epoch microseconds and nanoseconds, plus the int64 maximum and minimum.
OUT_OF_RANGE_TIMESTAMPS = [
    MIDNIGHT_MS * 10**3,
    MIDNIGHT_MS * 10**6,
    2**63 - 1,
    -(2**63),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    AMOUNT_TYPE: pa.decimal128(38, 18),
    "decimal(38,0)": pa.decimal128(38, 0),
}


def offset_to_datetime(ms: float) -> datetime:
    return MIDNIGHT + timedelta(milliseconds=ms)


def amount(value: float | str | None) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def address(token: str) -> str:
    return "0x" + token.encode().hex()


def swap(
    order: str, ms: float, bought=1, sold=2000, buy="WETH", sell="USDC", **fields
) -> dict:
    block_time = offset_to_datetime(ms)
    return dict.fromkeys(INPUT_SCHEMAS["swaps"]) | {
        "order_uid": order,
        "tx_hash": f"tx-{order}",
        "block_time": block_time,
        "block_date": block_time.date(),
        "block_month": block_time.date().replace(day=1),
        "buy_token": buy,
        "sell_token": sell,
        "buy_token_address": address(buy),
        "sell_token_address": address(sell),
        "token_pair": f"{buy}-{sell}",
        "units_bought": amount(bought),
        "units_sold": amount(sold),
        **fields,
    }


def tick(tick_id: int, ms: int, price=2000, qty=1, symbol="ETHUSDC", **fields) -> dict:
    return {
        "symbol": symbol,
        "tick_id": tick_id,
        "price": amount(price),
        "qty": amount(qty),
        "quote_qty": amount(price) * amount(qty),
        "time_ms": MIDNIGHT_MS + ms,
        "is_buyer_maker": True,
        "is_best_match": True,
        **fields,
    }


def quote(
    quote_id: int, ms: float, price=2000, feed="north", symbol="ETHUSDC", **fields
) -> dict:
    timestamps = {
        "quoted_at": offset_to_datetime(ms),
        "received_at": offset_to_datetime(ms),
    }
    return {
        "feed": feed,
        "symbol": symbol,
        "quote_id": quote_id,
        **timestamps,
        "price": amount(price),
        **fields,
    }


def market(symbol="ETHUSDC", base_token="WETH", quote_token="USDC") -> dict:
    addresses = {
        "base_address": address(base_token),
        "quote_address": address(quote_token),
    }
    return {
        "symbol": symbol,
        "base_token": base_token,
        "quote_token": quote_token,
        **addresses,
    }


def make_page_body(ticks: Iterable[dict]) -> str:
    return json.dumps(
        [
            {field: row[name] for name, field in TICK_JSON_NAMES.items()}
            for row in ticks
        ],
        default=str,
    )


def page(
    page_id: int, body: Iterable[dict] | str | None, symbol="ETHUSDC", fetched_ms=0
) -> dict:
    text = body if body is None or isinstance(body, str) else make_page_body(body)
    return {
        "page_id": page_id,
        "symbol": symbol,
        "fetched_at": offset_to_datetime(fetched_ms),
        "body": text,
    }


def csv_line(row: dict) -> str:
    values = (row[name] for name in SWAP_FIELDS)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value
        for value in values
    )
    return buffer.getvalue()


def extract(run_id: int, *lines: dict | str) -> list[dict]:
    """Build the CSV export rows for a run: a header, followed by swaps or raw text."""
    csv_lines = [
        ",".join(SWAP_FIELDS),
        *(line if isinstance(line, str) else csv_line(line) for line in lines),
    ]
    return [
        {"line_id": 1000 * run_id + index, "run_id": run_id, "csv_line": text}
        for index, text in enumerate(csv_lines)
    ]


def run(run_id: int, day: date = DAY, hours_late: int = 0) -> dict:
    """Build the row for a scheduled run that loads ``day``."""
    logical_time = datetime(day.year, day.month, day.day, 9, tzinfo=UTC) + timedelta(
        days=1
    )
    ran_at = logical_time + timedelta(hours=hours_late)
    return {
        "run_id": run_id,
        "logical_time": logical_time,
        "ran_at": ran_at,
        "run_type": "scheduled",
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in INPUT_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the input schema for ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_input_dfs(spark: SparkSession, **tables: Iterable[dict]) -> list[DataFrame]:
    return [
        make_input_df(spark, table_name, rows) for table_name, rows in tables.items()
    ]


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
