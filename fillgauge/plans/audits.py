"""Data quality checks for swaps and their extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillgauge.functions.text import atoms_equal_units, is_digits, normalize_symbol
from fillgauge.functions.time import day_of, day_of_ms, month_start
from fillgauge.operators.ids import find_duplicate_id_candidates
from fillgauge.operators.narrowing import prefilter_by_keys
from fillgauge.schemas import SWAP_FIELDS, SWAP_KEY, TICK_KEY, TICK_VALUES
from fillgauge.scratch import materialize
from fillgauge.sources.exports import (
    RUN_ORDER,
    valid_lines,
    landed_runs,
    latest_runs_per_day,
    parse_lines,
)
from fillgauge.sources.pages import DEDUP_ORDER, explode_page_ticks, parse_pages
from fillgauge.sources.swaps import distinct_swaps
from fillgauge.sources.tables import read_tables


def _rule_violations() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a swap violates it. Null means no violation."""

    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    def atoms_differ(side: str, suffix: str) -> Column:
        atoms = f"atoms_{suffix}"
        units = f"units_{suffix}"
        decimals = f"{side}_decimals"
        is_comparable = is_digits(atoms) & F.isnotnull(units) & F.isnotnull(decimals)
        return is_comparable & ~atoms_equal_units(atoms, units, decimals)

    dates_match = (F.col("block_date") == day_of("block_time")) & (
        F.col("block_month") == month_start("block_time")
    )
    valid_pairs = [
        F.concat_ws("-", "buy_token", "sell_token"),
        F.concat_ws("-", "sell_token", "buy_token"),
    ]
    has_symbols = F.isnotnull("buy_token") & F.isnotnull("sell_token")
    return {
        "missing_time": F.isnull("block_time"),
        "wrong_date": F.isnotnull("block_time") & is_not_true(dates_match),
        "bad_units": is_not_true(
            (F.col("units_sold") > 0) & (F.col("units_bought") > 0)
        ),
        "wrong_pair": has_symbols & is_not_true(F.col("token_pair").isin(valid_pairs)),
        "bad_atoms": ~(is_digits("atoms_sold") & is_digits("atoms_bought")),
        "atoms_mismatch": atoms_differ("sell", "sold") | atoms_differ("buy", "bought"),
        "unknown_token": F.isnull("sell_known") | F.isnull("buy_known"),
    }


def audit_fields(swaps: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return one row per swap and violated ``rule``. Only the violations are shuffled."""
    for side in ("sell", "buy"):
        token_lookup = tokens.select("token_address", "token_decimals", F.lit(True))
        token_lookup = token_lookup.toDF(
            f"{side}_token_address", f"{side}_decimals", f"{side}_known"
        )
        swaps = swaps.join(token_lookup, f"{side}_token_address", "left")
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in _rule_violations().items())
    )
    return distinct_swaps(
        swaps.withColumn("rule", F.explode(violations)).filter(F.isnotnull("rule")),
        "rule",
    )


def find_impersonating_tokens(swaps: DataFrame, markets: DataFrame) -> DataFrame:
    """Return tokens that use a listed token's symbol but a different address, with their traded volume."""
    market_tokens = [
        F.struct(F.col(f"{side}_token"), F.col(f"{side}_address"))
        for side in ("base", "quote")
    ]
    swap_tokens = [
        F.struct(F.col(f"{side}_token"), F.col(f"{side}_token_address"))
        for side in ("sell", "buy")
    ]

    def explode_tokens(
        df: DataFrame, tokens: Sequence[Column], *keep_cols: str
    ) -> DataFrame:
        token_structs = (
            token.cast("struct<shown: string, address: string>") for token in tokens
        )
        return df.select(
            *keep_cols, F.posexplode(F.array(*token_structs)).alias("leg", "token")
        ).select(
            *keep_cols,
            "leg",
            F.lower("token.address").alias("token_address"),
            F.col("token.shown").alias("shown_symbol"),
            normalize_symbol("token.shown").alias("listed_token"),
        )

    listed_tokens = explode_tokens(markets, market_tokens)
    mismatched_legs = (
        explode_tokens(swaps, swap_tokens, *SWAP_KEY, "usd_value")
        .filter(F.isnotnull("token_address"))
        .join(listed_tokens, "listed_token", "left_semi")
        .join(listed_tokens, ["listed_token", "token_address"], "left_anti")
        .distinct()
    )
    return mismatched_legs.groupBy("token_address", "shown_symbol", "listed_token").agg(
        F.count("*").alias("legs"), F.sum("usd_value").alias("usd_value")
    )


def repeated_keys(df: DataFrame, candidates: DataFrame, day: Column) -> DataFrame:
    """Return each duplicate key with its counts of rows, distinct rows and distinct days.

    ``candidates`` has the key columns and must include every duplicate key. Only matching rows are compared in full.
    """
    key = candidates.columns
    versions = (
        prefilter_by_keys(df, candidates)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )
    key_counts = versions.groupBy(*key).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct(day).alias("distinct_days"),
    )
    duplicates = key_counts.filter(F.col("row_count") > 1)
    return duplicates.select(
        F.concat_ws(":", *key).alias("key_value"),
        "row_count",
        "distinct_rows",
        "distinct_days",
    )


def check_raw_keys(swaps: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the ``repeated_keys`` of swaps and ticks, using the raw tables' unique keys."""
    duplicate_orders = (
        swaps.groupBy("order_uid")
        .count()
        .filter(F.col("count") > 1)
        .select("order_uid")
    )
    swap_duplicates = repeated_keys(swaps, duplicate_orders, day_of("block_time"))
    tick_duplicates = repeated_keys(
        ticks,
        find_duplicate_id_candidates(ticks, ["symbol"], "tick_id"),
        day_of_ms("time_ms"),
    )
    return swap_duplicates.select(F.lit("swaps").alias("table_name"), "*").union(
        tick_duplicates.select(F.lit("ticks"), "*")
    )


def diff_extracts(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the fills each extract added, removed or changed, compared with the previous extract of the same day."""
    reruns = (
        landed_runs(runs, lines)
        .withColumn(
            "previous_run_id",
            F.lag("run_id").over(Window.partitionBy("day").orderBy(*RUN_ORDER)),
        )
        .filter(F.isnotnull("previous_run_id"))
        .withColumn("source_run", F.explode(F.array("run_id", "previous_run_id")))
    )
    fills = (
        valid_lines(parse_lines(lines))
        .withColumnRenamed("run_id", "source_run")
        .join(reruns, "source_run")
    )

    def get_latest_fields(run_col: str) -> Column:
        line = F.struct("line_id", F.struct(*SWAP_FIELDS).alias("fields"))
        return F.max(F.when(F.col("source_run") == F.col(run_col), line))["fields"]

    group_cols = ["run_id", *SWAP_KEY, "previous_run_id", "day"]
    compared = fills.groupBy(*group_cols).agg(
        get_latest_fields("previous_run_id").alias("old"),
        get_latest_fields("run_id").alias("new"),
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return compared.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *group_cols,
        change_type.alias("change_type"),
        F.col("old.usd_value").alias("old_usd_value"),
        F.col("new.usd_value").alias("new_usd_value"),
    )


def find_late_ticks(pages: DataFrame, runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the ticks that a reload would insert, update or delete, per symbol and day.

    Compares the version of each tick that deduplication selected as of the day's last successful run with the version
    it selects now. If no run succeeded, all of the day's ticks count. ``complete_at`` is the latest fetch time among
    the current versions.
    """
    tick_versions = materialize(explode_page_ticks(parse_pages(pages)))
    tick_days = (
        tick_versions.select(*TICK_KEY, day_of_ms("time_ms").alias("day"))
        .dropna()
        .distinct()
    )
    version = F.struct(
        *DEDUP_ORDER, "fetched_at", F.struct(*TICK_VALUES).alias("values")
    )
    selected_versions = (
        tick_days.join(latest_runs_per_day(runs, lines), "day", "left")
        .join(tick_versions, TICK_KEY)
        .groupBy(*TICK_KEY, "day", "run_id")
        .agg(
            F.max(F.when(F.col("fetched_at") <= F.col("ran_at"), version)).alias(
                "then"
            ),
            F.max(version).alias("now"),
        )
    )

    def get_values_for_day(version_col: str) -> Column:
        values = F.col(version_col)["values"]
        return F.when(day_of_ms(values["time_ms"]) == F.col("day"), values)

    daily_counts = selected_versions.groupBy("symbol", "day", "run_id").agg(
        F.count(get_values_for_day("now")).alias("tick_count"),
        F.count_if(
            ~get_values_for_day("now").eqNullSafe(get_values_for_day("then"))
        ).alias("late_ticks"),
        F.max("now.fetched_at").alias("complete_at"),
    )
    return daily_counts.withColumn("reload", F.col("late_ticks") > 0)


def swap_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report swaps with missing or inconsistent fields."""
    return audit_fields(*read_tables(spark, data_dir, "swaps", "tokens"))


def token_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tokens that impersonate a listed symbol and could add unrelated volume to the results."""
    return find_impersonating_tokens(*read_tables(spark, data_dir, "swaps", "markets"))


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that would violate uniqueness in the raw tables, distinguishing exact duplicates from conflicts."""
    return check_raw_keys(*read_tables(spark, data_dir, "swaps", "ticks"))


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report upstream changes between consecutive extracts of the same day."""
    return diff_extracts(*read_tables(spark, data_dir, "swap_exports", "load_runs"))


def days_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days need reloading because ticks arrived after their last run."""
    return find_late_ticks(
        *read_tables(spark, data_dir, "tick_pages", "load_runs", "swap_exports")
    )
