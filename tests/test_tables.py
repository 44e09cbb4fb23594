"""Test the guarantees jobs rely on for warehouse tables, scratch directories, report files and database tables."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fillgauge import scratch
from fillgauge.functions.time import DAY_MS, HOUR_MS
from fillgauge.periods import Period
from fillgauge.schemas import AMOUNT_TYPE
from fillgauge.sinks.database import URL_SETTING, Database, DatabaseTable
from fillgauge.sinks.reports import publish_csv
from fillgauge.sinks.table import Table, TableSpec
from fillgauge.sinks.warehouse import RAW_SWAPS, Warehouse
from tests.rows import DAY, MIDNIGHT_MS, make_input_df, offset_to_datetime, swap
from tests.support import assert_same_rows, stopping_at

EVENTS = TableSpec(
    "raw", "events", {"name": "string", "ms": "bigint"}, time="ms", order=("ms", "name")
)
NEXT_DAY = DAY + timedelta(days=1)


def events(spark, **offsets_ms):
    rows = [
        (name, None if ms is None else MIDNIGHT_MS + ms)
        for name, ms in offsets_ms.items()
    ]
    return spark.createDataFrame(rows, "name string, ms long")


def names(df) -> str:
    return " ".join(sorted(row.name for row in df.collect()))


@pytest.fixture
def table(spark, warehouse) -> Table:
    table = warehouse.table(EVENTS)
    table.append(
        events(spark, early=0, late=20 * HOUR_MS, tomorrow=DAY_MS, timeless=None)
    )
    return table


def test_writes_resolve_columns_by_name_or_position(spark, table):
    table.append(events(spark, named=1).select("ms", "name"))
    table.insert(events(spark, placed=2).toDF("first", "second"))
    table.append_new(events(spark, early=3, new=4), ["name"])
    assert (
        names(
            table.read_period(
                Period(offset_to_datetime(1), offset_to_datetime(HOUR_MS))
            )
        )
        == "named new placed"
    )


def test_replace_preserves_files_in_other_partitions(spark, table):
    other_files = set(table.read([NEXT_DAY, None]).inputFiles())
    table.replace(events(spark, new=5), [DAY])
    assert names(table.read()) == "new timeless tomorrow"
    assert len(other_files) == 2 and other_files < set(table.read().inputFiles())


def test_replace_clears_target_partitions_without_new_rows(spark, table):
    table.replace(events(spark, new=DAY_MS), [DAY, NEXT_DAY, None])
    assert names(table.read()) == "new"


def test_failed_write_preserves_existing_partition(spark, warehouse):
    table = warehouse.table(TableSpec("raw", "unsorted", EVENTS.columns, time="ms"))
    table.append(events(spark, old=0))
    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            events(spark, new=5).withColumn("name", F.raise_error("lost executor")),
            [DAY],
        )
    assert names(table.read()) == "old"


def test_delete_period_excludes_end_boundary_and_null_timestamps(table):
    for _ in range(2):
        table.delete_period(
            Period(offset_to_datetime(-DAY_MS), offset_to_datetime(20 * HOUR_MS))
        )
        assert names(table.read()) == "late timeless tomorrow"
    table.delete_period(Period(offset_to_datetime(1), offset_to_datetime(2 * DAY_MS)))
    assert names(table.read()) == "timeless"


def test_upsert_moves_inserts_and_deletes_rows(spark, table):
    keys_df = events(spark, timeless=0, tomorrow=0).select("name")
    table.upsert(events(spark, timeless=7, new=8), keys_df, [DAY, NEXT_DAY, None])
    assert names(table.read()) == names(table.read([DAY])) == "early late new timeless"


def test_interrupted_rewrite_recovers_lost_partition_on_next_access(
    spark, warehouse, table
):
    with stopping_at(Table, "_overwrite"):
        table.delete_period(Period(offset_to_datetime(0), offset_to_datetime(1)))
    table.replace(events(spark), [DAY])
    assert names(warehouse.table(EVENTS).read()) == "late timeless tomorrow"


def test_compacts_only_partitions_with_many_small_files(spark, table):
    table.append(events(spark, second=1))
    table.append(events(spark, third=2, other=DAY_MS))
    table.compact([DAY, NEXT_DAY, NEXT_DAY + timedelta(days=1)], from_files=3)
    assert [len(table.read([day]).inputFiles()) for day in (DAY, NEXT_DAY)] == [1, 2]
    assert names(table.read([DAY])) == "early late second third"


def test_table_is_seeded_only_once(spark, warehouse):
    table = warehouse.table(EVENTS)
    table.seed(events(spark, first=0))
    table.seed(events(spark, second=0))
    assert names(table.read()) == "first"


def test_existing_files_are_registered_in_empty_catalog(spark, warehouse, table):
    reopened_table = Warehouse(
        spark, warehouse.root, prefix=f"again_{warehouse.prefix}"
    ).table(EVENTS)
    assert names(spark.table(reopened_table.name)) == "early late timeless tomorrow"


def test_warehouses_with_different_roots_cannot_share_prefix(
    spark, warehouse, table, tmp_path
):
    with pytest.raises(ValueError, match="Choose another prefix"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).table(EVENTS)


def test_parquet_files_are_sorted_by_time_and_have_timestamp_statistics(
    spark, warehouse
):
    table = warehouse.table(RAW_SWAPS)
    table.append(
        make_input_df(
            spark, "swaps", [swap(str(ms), ms) for ms in (9_000, 1_000, 5_000)]
        )
    )
    [file] = (pq.ParquetFile(urlparse(uri).path) for uri in table.read().inputFiles())
    assert file.read()["order_uid"].to_pylist() == ["1000", "5000", "9000"]
    assert file.metadata.row_group(0).column(
        file.schema.names.index("block_time")
    ).statistics.max == offset_to_datetime(9_000)


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    def get_data_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_data_dir(scratch.materialize(spark.range(3)))
    with scratch.scope(spark):
        scoped_dir = get_data_dir(scratch.materialize(spark.range(3)))
    assert outer_dir.exists() and not scoped_dir.exists()
    assert outer_dir.is_relative_to(urlparse(scratch.get_shared_folder(spark)).path)


def test_cluster_has_no_local_fallback_for_shared_folder_or_database():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    unconfigured_spark = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(unconfigured_spark)
    with pytest.raises(RuntimeError, match=URL_SETTING):
        Database.of_session(unconfigured_spark)


def test_republishing_report_overwrites_only_affected_partitions(spark, tmp_path):
    def publish(*rows):
        return publish_csv(
            spark.createDataFrame(rows, "label string, day date, figure double"),
            str(tmp_path),
            "day",
        )

    publish(("old", DAY, 1.0), (' a,"b" ', NEXT_DAY, None))
    published_df = publish(("", DAY, 1 / 3), (None, DAY, 0.0))
    assert_same_rows(
        published_df.collect(),
        [("", DAY, 1 / 3), (None, DAY, 0.0), (' a,"b" ', NEXT_DAY, None)],
    )
    assert (
        next(tmp_path.glob(f"day={DAY}/*.csv")).read_text().startswith("label,figure\n")
    )


@pytest.fixture
def database_table(spark) -> DatabaseTable:
    target = DatabaseTable(
        spark, Database.embedded(spark), "events", EVENTS.columns, time="ms", key=["ms"]
    )
    target.create()
    target.replace(
        events(spark, **{" it's é ": 0, "tomorrow": DAY_MS}),
        [Period.of_days(DAY, NEXT_DAY)],
    )
    return target


def test_database_create_is_idempotent_and_replace_is_limited_to_periods(
    spark, database_table
):
    database_table.create()
    database_table.replace(events(spark, new=DAY_MS + 1), [Period.of_days(NEXT_DAY)])
    assert names(database_table.read()) == " it's é  new"


def test_failed_database_replace_rolls_back(spark, database_table):
    with pytest.raises(Exception, match="duplicate key"):
        database_table.replace(
            events(spark, one=DAY_MS, other=DAY_MS), [Period.of_days(NEXT_DAY)]
        )
    assert names(database_table.read()) == " it's é  tomorrow"


def test_full_refresh_deletes_days_missing_from_source(spark, database_table):
    database_table.replace(events(spark, new=DAY_MS + 1))
    assert names(database_table.read()) == "new"


def test_generated_sql_defines_column_types_primary_key_and_time_index(spark):
    schema = {
        "id": "string",
        "ms": "bigint",
        "paid": AMOUNT_TYPE,
        "day": "date",
        "seen": "timestamp",
        "whole": "boolean",
    }
    target = DatabaseTable(
        spark,
        Database("jdbc:postgresql://db.example/results"),
        "fills",
        schema,
        "ms",
        ["id"],
    )
    assert target.creating() == [
        'CREATE TABLE fills ("id" VARCHAR(32000), "ms" BIGINT, "paid" DECIMAL(38,18), "day" DATE, "seen" TIMESTAMP, '
        '"whole" BOOLEAN, PRIMARY KEY ("id"))',
        'CREATE INDEX fills_by_time ON fills ("ms")',
    ]
    assert target.replacing(None, "loaded")[0] == "DELETE FROM fills"
    assert (
        target.replacing([Period.of_ms(5, 7)], "loaded")[0]
        == 'DELETE FROM fills WHERE "ms" >= 5 AND "ms" < 7'
    )


@pytest.mark.parametrize(
    ("kind", "fitting", "too_large"),
    [("string", "ab🙂", "abc🙂"), (AMOUNT_TYPE, f"{10**13 - 1}.{1:018}", f"{10**13}")],
)
def test_raises_when_database_would_truncate_value(spark, kind, fitting, too_large):
    def cast_and_validate(text):
        validated_col = Database("jdbc:derby:unused", text_length=4).unchanged(
            "value", kind
        )
        return str(
            spark.range(1)
            .select(F.lit(text).cast(kind).alias("value"))
            .select(validated_col)
            .first()
            .value
        )

    assert cast_and_validate(fitting) == fitting
    with pytest.raises(Exception, match="does not fit"):
        cast_and_validate(too_large)


def test_write_preserves_session_config(spark, configure, table):
    configure({"spark.sql.parquet.outputTimestampType": "INT96"})
    table.append(events(spark, new=0))
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
