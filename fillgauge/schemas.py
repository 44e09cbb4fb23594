"""Schemas of the input and stored tables, as ordered mappings from column name to Spark type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

AMOUNT_TYPE = "decimal(38,18)"
ATOMS_TYPE = "decimal(38,0)"

# Deduplication keys: input rows with the same values in these columns are duplicates.
SWAP_KEY = ["tx_hash", "order_uid"]
TICK_KEY = ["symbol", "tick_id"]

# Swap fields, in the column order of the upstream table and its CSV extracts.
SWAP_FIELDS = {
    "block_number": "bigint",
    "block_date": "date",
    "block_time": "timestamp",
    "tx_hash": "string",
    "order_uid": "string",
    "trader": "string",
    "sell_token_address": "string",
    "sell_token": "string",
    "buy_token_address": "string",
    "buy_token": "string",
    "token_pair": "string",
    "order_type": "string",
    "partial_fill": "boolean",
    "fill_proportion": AMOUNT_TYPE,
    "surplus_usd": AMOUNT_TYPE,
    "units_sold": AMOUNT_TYPE,
    "atoms_sold": "string",
    "units_bought": AMOUNT_TYPE,
    "atoms_bought": "string",
    "usd_value": AMOUNT_TYPE,
    "buy_price": AMOUNT_TYPE,
    "buy_value_usd": AMOUNT_TYPE,
    "sell_price": AMOUNT_TYPE,
    "sell_value_usd": AMOUNT_TYPE,
    "fee": AMOUNT_TYPE,
    "fee_atoms": ATOMS_TYPE,
    "fee_usd": AMOUNT_TYPE,
}

# Non-key fields that the exchange reports for each tick.
TICK_VALUES = {
    "price": AMOUNT_TYPE,
    "qty": AMOUNT_TYPE,
    "quote_qty": AMOUNT_TYPE,
    "time_ms": "bigint",
    "is_buyer_maker": "boolean",
    "is_best_match": "boolean",
}

# Maps tick column names to the exchange's JSON field names.
TICK_JSON_NAMES = {
    "tick_id": "id",
    "price": "price",
    "qty": "qty",
    "quote_qty": "quoteQty",
    "time_ms": "time",
    "is_buyer_maker": "isBuyerMaker",
    "is_best_match": "isBestMatch",
}

INPUT_SCHEMAS = {
    "swaps": {**SWAP_FIELDS, "block_month": "date"},
    "ticks": {"symbol": "string", "tick_id": "bigint", **TICK_VALUES},
    "tick_pages": {
        "page_id": "bigint",
        "symbol": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
    "swap_exports": {"line_id": "bigint", "run_id": "bigint", "csv_line": "string"},
    "feed_prices": {
        "feed": "string",
        "symbol": "string",
        "quote_id": "bigint",
        "quoted_at": "timestamp",
        "received_at": "timestamp",
        "price": AMOUNT_TYPE,
    },
    "load_runs": {
        "run_id": "bigint",
        "logical_time": "timestamp",
        "ran_at": "timestamp",
        "run_type": "string",
    },
    "markets": {
        "symbol": "string",
        "base_token": "string",
        "quote_token": "string",
        "base_address": "string",
        "quote_address": "string",
    },
    "tokens": {
        "token_address": "string",
        "token_symbol": "string",
        "token_decimals": "int",
    },
}

# The initial raw layer schema stores fill proportions and fees as integers.
RAW_SWAPS = {
    **SWAP_FIELDS,
    "block_number": "int",
    "fill_proportion": "bigint",
    "fee": "bigint",
    "fee_atoms": "bigint",
    "fee_usd": "bigint",
}

# Column type changes introduced by versions 1 and 2 of the raw swaps schema.
EXACT_SWAP_TYPES = {
    name: dtype for name, dtype in SWAP_FIELDS.items() if dtype != RAW_SWAPS[name]
}
NUMERIC_ATOMS = {"atoms_sold": ATOMS_TYPE, "atoms_bought": ATOMS_TYPE}

RAW_TICKS = {"tick_id": "bigint", **TICK_VALUES}

TICK_JSON = {TICK_JSON_NAMES[name]: dtype for name, dtype in RAW_TICKS.items()}

# Staging table schema: each row holds a swap, its matched price point and the price difference.
PRICE_IMPROVEMENTS = {
    "trade_ts": "bigint",
    "buy_token": "string",
    "sell_token": "string",
    "trade_price": "double",
    "baseline_price": "double",
    "diff_ms": "double",
    "price_improvement": "double",
    "units_bought": AMOUNT_TYPE,
    "units_sold": AMOUNT_TYPE,
    "baseline_ts": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
