"""Landed responses from the exchange's history service. Each page body is expected to be a JSON array of ticks."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.functions.columns import ColumnOrName
from fillgauge.functions.text import matches_type_format
from fillgauge.functions.time import day_of_ms
from fillgauge.operators.keyed import last_per_key
from fillgauge.operators.narrowing import prefilter_by_keys
from fillgauge.periods import Period
from fillgauge.schemas import (
    AMOUNT_TYPE,
    TICK_JSON,
    TICK_JSON_NAMES,
    TICK_KEY,
    Schema,
    to_ddl,
)

# Maximum number of ticks the history service returns per request.
PAGE_SIZE = 1_000

# Deduplication keeps the last version of each tick in this order.
DEDUP_ORDER = ["page_id", "position"]

# On a bare array, from_json nulls unparseable fields, accepts a single object and ignores trailing text. The input is
# therefore wrapped in an envelope and followed by a nonce, which input that escapes the envelope cannot forge.
_NONCE = secrets.randbits(63)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": f"corrupt_{_NONCE}",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_AMOUNT_FIELDS = [field for field, dtype in TICK_JSON.items() if dtype == AMOUNT_TYPE]
# Matches an escape sequence, or a quoted amount containing anything other than digits and decimal points.
_SUSPECT_AMOUNT_PATTERN = (
    rf"""\\|"(?:{"|".join(_AMOUNT_FIELDS)})"\s*+:\s*+"[0-9.]*+[^"]"""
)


def _parse_array(text: Column, fields: Schema) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON array whose objects match ``fields``."""
    wrapped = F.concat(
        F.lit(f'{{"{_NONCE}":['), text, F.lit(f',[{{"id":{_NONCE}}}]]}}')
    )
    envelope_ddl = to_ddl(
        {
            f"{_NONCE}": f"array<array<struct<{to_ddl(fields)}>>>",
            f"corrupt_{_NONCE}": "string",
        }
    )

    def unwrap(parsed: Column) -> Column:
        arrays = parsed[f"{_NONCE}"]
        is_valid = parsed[f"corrupt_{_NONCE}"].isNull() & (
            F.get(F.get(arrays, 1), 0)["id"] == _NONCE
        )
        return F.when(is_valid, F.get(arrays, 0))

    return F.transform(
        F.array(F.from_json(wrapped, envelope_ddl, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def with_parsed_ticks(df: DataFrame, text: Column) -> DataFrame:
    """Add a ``ticks`` array parsed from ``text``. It is null unless every known field matches its type."""

    def has_malformed_amount(tick: Column) -> Column:
        return ~F.least(
            *(matches_type_format(tick[field], AMOUNT_TYPE) for field in _AMOUNT_FIELDS)
        )

    # Spark parses the quoted amount "1,5" as 15, so suspect input is parsed again with its amounts as strings.
    raw = _parse_array(
        text, {"id": "bigint", **dict.fromkeys(_AMOUNT_FIELDS, "string")}
    )
    is_malformed = F.when(
        text.rlike(_SUSPECT_AMOUNT_PATTERN), F.exists(raw, has_malformed_amount)
    ).eqNullSafe(True)
    # Wrap the parse in a generator so that downstream filters do not parse the text again.
    return df.withColumn(
        "ticks",
        F.explode(F.array(F.when(~is_malformed, _parse_array(text, TICK_JSON)))),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into a ``ticks`` array. Malformed pages get a ``reason`` and keep their ``body``.

    A page is valid only if all its elements are: each needs an integer id and time, and every other known field must
    match its type or be absent.
    """
    parsed = with_parsed_ticks(pages, F.col("body"))
    reason = (
        F.when(F.isnull("body") | (F.col("body") == ""), "no_body")
        .when(F.isnull("ticks"), "unreadable")
        .when(
            F.exists("ticks", lambda tick: tick["id"].isNull() | tick["time"].isNull()),
            "missing_id_or_time",
        )
    )
    is_valid = F.isnull("reason")
    return parsed.withColumn("reason", reason).select(
        "page_id",
        "symbol",
        "fetched_at",
        "reason",
        F.when(is_valid, F.col("ticks")).alias("ticks"),
        F.when(~is_valid, F.col("body")).alias("body"),
    )


def malformed_pages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("reason")).drop("ticks")


def explode_page_ticks(parsed: DataFrame) -> DataFrame:
    """Explode valid pages into one row per tick, with its ``page_id`` and ``position``. Duplicates are kept."""
    exploded = parsed.select(
        "page_id", "symbol", "fetched_at", F.posexplode("ticks").alias("index", "tick")
    )
    fields = (
        F.col("tick")[field].alias(name) for name, field in TICK_JSON_NAMES.items()
    )
    return exploded.select(
        "page_id",
        (F.col("index") + 1).alias("position"),
        "symbol",
        *fields,
        "fetched_at",
    )


def latest_tick_versions(tick_versions: DataFrame) -> DataFrame:
    """Deduplicate ``explode_page_ticks`` output by symbol and id, keeping the version from the latest page."""
    return last_per_key(tick_versions, TICK_KEY, DEDUP_ORDER)


def id_block(tick_id: ColumnOrName) -> Column:
    """Bucket tick ids into roughly page-sized blocks. All versions of a tick share one, even if their times differ."""
    return F.shiftright(tick_id, PAGE_SIZE.bit_length())


def latest_tick_versions_in_period(
    tick_versions: DataFrame, period: Period
) -> DataFrame:
    """Return the ``latest_tick_versions`` whose time falls in ``period``.

    A newer version may move a tick out of the period, so the input is prefiltered by id rather than by time: only rows
    with an id near one seen in the period are shuffled. This scans ``tick_versions`` twice.
    """
    in_period = period.holds_ms("time_ms")
    bucketed = tick_versions.withColumn("id_block", id_block("tick_id"))
    candidates = prefilter_by_keys(
        bucketed, bucketed.filter(in_period).select("symbol", "id_block")
    ).drop("id_block")
    return latest_tick_versions(candidates).filter(in_period)


def summarise_page_contents(parsed: DataFrame) -> DataFrame:
    """Return one row per page with the distinct ``days`` and ``id_blocks`` of its ticks, usually one or two of each."""
    days = F.array_distinct(F.transform("ticks.time", day_of_ms))
    id_blocks = F.array_distinct(F.transform("ticks.id", id_block))
    return parsed.select(
        "page_id", "symbol", days.alias("days"), id_blocks.alias("id_blocks")
    )


def find_pages_for_period(page_summaries: DataFrame, period: Period) -> DataFrame:
    """Return the ids of pages in ``summarise_page_contents`` output that may hold a version of a tick in ``period``."""
    blocks = page_summaries.withColumn("id_block", F.explode("id_blocks"))
    period_blocks = blocks.filter(F.arrays_overlap("days", F.lit(period.days))).select(
        "symbol", "id_block"
    )
    return prefilter_by_keys(blocks, period_blocks).select("page_id")


def index_pages(parsed: DataFrame, period: Period) -> DataFrame:
    """Return one row per page with its status, first and last tick, and whether it is ``needed`` for ``period``."""
    size = F.array_size("ticks")
    first = F.try_element_at("ticks", F.lit(1))
    last = F.try_element_at("ticks", F.lit(-1))
    overlaps = (first["time"] < period.end_ms) & (last["time"] >= period.start_ms)
    return parsed.select(
        "page_id",
        "symbol",
        F.when(size.isNull(), "malformed")
        .when(size == 0, "empty")
        .otherwise("ok")
        .alias("status"),
        size.cast("bigint").alias("tick_count"),
        first["id"].alias("first_id"),
        first["time"].alias("first_ms"),
        last["id"].alias("last_id"),
        last["time"].alias("last_ms"),
        F.coalesce(overlaps, F.lit(False)).alias("needed"),
    )
