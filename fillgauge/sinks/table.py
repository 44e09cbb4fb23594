"""Partitioned Parquet tables in the Spark catalog, with support for idempotent writes.

Each table assumes a single writer. Writes use dynamic partition overwrite, so a write whose tasks fail leaves the
existing rows in place.
"""

import json
from collections import ChainMap
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge import files
from fillgauge.functions.time import DAY_MS, HOUR_MS, day_of, day_of_ms
from fillgauge.operators.narrowing import prefilter_by_keys, split_by_bloom_filter
from fillgauge.operators.ordered import sorted_distinct
from fillgauge.periods import Period, covered_days
from fillgauge.schemas import Schema, to_ddl
from fillgauge.scratch import ScratchFolder
from fillgauge.session import ConfigOverride

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Parquet has no statistics for Spark's default timestamp encoding, and the encoding cannot be set as a writer option.
_TIMESTAMP_MICROS_OVERRIDE = ConfigOverride(
    "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
)

# Identifies a leaf directory: the partition value, followed by the shard number if the table is sharded.
Folder = tuple

SHARD_BY_SYMBOL = "pmod(xxhash64(symbol), 16)"

_FILE_COUNT_THRESHOLD = 200
_SMALL_FILE_BYTES = 4 * 2**20


def shard_by_hour(epoch_ms_col: str) -> str:
    return f"pmod({epoch_ms_col}, {DAY_MS}) div {HOUR_MS}"


class WriteLayout(Enum):
    """How rows are distributed across tasks and files on write."""

    # Write as few files per partition as its size allows.
    COMPACT = auto()
    # Range-partition files by the table's sort order, which should end in columns that uniquely identify a row.
    RANGES = auto()
    # Like RANGES, but also deduplicate on the sort key.
    DISTINCT_RANGES = auto()
    # No shuffle, for input that is already roughly in time order.
    AS_ARRIVED = auto()


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Attributes:
        columns: all columns except the partition column.
        time: the timestamp or epoch-millisecond column that ``day`` is derived from. If unset, input rows must include
            the partition column.
        order: the sort order within each file, which enables data skipping.
        shard: a SQL expression, such as ``SHARD_BY_SYMBOL``, that yields a small integer used to subpartition the
            table. Updating a row then rewrites only its shard.
        revisions: the column type changes in each subsequent schema version.
    """

    layer: str
    name: str
    columns: Schema
    time: str | None = None
    order: Sequence[str] = ()
    layout: WriteLayout = WriteLayout.COMPACT
    partition: str = "day"
    partition_type: str = "date"
    shard: str | None = None
    revisions: Sequence[Schema] = ()

    def at_version(self, version: int) -> Self:
        return replace(
            self,
            columns=dict(ChainMap(*reversed(self.revisions[:version]), self.columns)),
        )


class Table:
    """A partitioned Parquet table. Partitions are identified by value, such as a date, an integer or ``None``."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, name: str, path: str
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.name = name
        self.path = path
        self.schema = {**spec.columns, spec.partition: spec.partition_type}
        self._levels = [spec.partition, "shard"] if spec.shard else [spec.partition]
        self._stored_schema = (
            {**self.schema, "shard": "int"} if spec.shard else self.schema
        )
        self._journal = f"{path}_journal"
        self._pending_note = f"{self._journal}/pending_rewrite.json"
        self._seeded_note = f"{self._journal}/seeded.txt"

    def create(self) -> Self:
        """Create the table if it does not exist, recover existing partitions, and complete any interrupted rewrite."""
        if not self.spark.catalog.tableExists(self.name):
            files.make_folder(self.spark, self.path)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self._stored_schema)}) USING parquet "
                f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({','.join(self._levels)}) LOCATION :path",
                args={"path": self.path},
            )
        if (
            self.has_files()
            and not self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ):
            self.spark.catalog.recoverPartitions(self.name)
        self._finish_rewrite()
        return self

    def has_files(self) -> bool:
        """Return whether the table has any data, using one directory listing and no file reads."""
        return (
            files.find_first_match(self.spark, self.path, f"{self.spec.partition}=*")
            is not None
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self._stored(partitions).drop("shard")

    def read_outside(self, partitions: Collection) -> DataFrame:
        """Read all rows that are not in ``partitions``."""
        return self.read().filter(~self._within(partitions).eqNullSafe(True))

    def read_period(self, *periods: Period | None) -> DataFrame:
        """Read the rows whose time falls in any of ``periods``, using partition pruning and row group skipping.

        ``None`` selects the null partition.
        """
        conditions = [
            self._during(period) if period else self._within([None])
            for period in periods
        ] or [F.lit(False)]
        # Combine conditions pairwise to keep the expression tree shallow when there are many periods.
        while len(conditions) > 1:
            conditions = [*conditions[2:], conditions[0] | conditions[1]]
        return self.read(covered_days(periods)).filter(conditions[0])

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values of ``df`` to the driver."""
        return [
            row[0]
            for row in self._placed(df).select(self.spec.partition).distinct().collect()
        ]

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name."""
        self._write(self._laid_out(df), overwrite=False)

    def insert(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by position."""
        self.append(df.toDF(*self.spec.columns))

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append the rows of ``df`` whose key is not already in the table."""
        df = self._typed(df)
        if self.has_files():
            existing_keys = prefilter_by_keys(self.read().select(*key), df.select(*key))
            df = df.join(existing_keys, list(key), "left_anti")
        self.append(df)

    def seed(self, df: DataFrame) -> None:
        """Load the table's initial data, unless a previous seed completed."""
        if not files.read_text(self.spark, self._seeded_note):
            self.replace(df)
            files.write_text(self.spark, self._seeded_note, "seeded")

    def replace(self, df: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite the partitions present in ``df``, and clear any of ``partitions`` that receive no rows."""
        if self.spec.shard and self.has_files():
            partitions = {*partitions, *self.partitions_of(df)}
        self._overwrite(self._laid_out(df), self._folders_in(partitions))

    def upsert(self, df: DataFrame, keys: DataFrame, partitions: Collection) -> None:
        """Atomically delete the rows in ``partitions`` that match ``keys`` and insert ``df``.

        Only directories with deletes or inserts are rewritten, and their remaining rows are copied without a shuffle.
        ``df`` and ``keys`` are evaluated more than once, so they should be cheap to recompute.
        """
        df = self._typed(df)
        to_delete = prefilter_by_keys(self._stored(partitions), keys).join(
            keys, keys.columns, "left_semi"
        )
        if folders := list(
            map(
                tuple,
                to_delete.unionByName(df).select(*self._levels).distinct().collect(),
            )
        ):
            candidates, unaffected = split_by_bloom_filter(
                self._stored_in(folders), keys
            )
            merged = candidates.join(keys, keys.columns, "left_anti").unionByName(df)
            self._overwrite_with_journal(
                unaffected.unionByName(merged.hint("rebalance", *self._levels)), folders
            )

    def apply(self, changes: DataFrame, key: Sequence[str]) -> None:
        """Apply the materialized output of ``find_upsert_changes``. Inserts are appended; only updates need a rewrite.

        If interrupted, rerunning the comparison finds the changes that have not been applied yet.
        """
        is_update = F.isnotnull("old")
        values = F.coalesce("old", "new").alias("values")
        partitioned = self._placed(
            changes.select(*key, is_update.alias("is_update"), values).select(
                "*", "values.*"
            )
        )
        affected = (
            partitioned.select(self.spec.partition, "is_update").distinct().collect()
        )
        if update_partitions := [
            partition for partition, is_updated in affected if is_updated
        ]:
            updates = changes.filter(is_update).select(*key, "new.*")
            self.upsert(updates, updates.select(*key), update_partitions)
        if insert_partitions := [
            partition for partition, is_updated in affected if not is_updated
        ]:
            inserts = self._typed(changes.filter(~is_update).select(*key, "new.*"))
            self._write(inserts.hint("rebalance", *self._levels), overwrite=False)
            self.compact(insert_partitions)

    def delete_period(self, period: Period) -> None:
        """Delete the rows in ``period``. Full days are dropped unscanned; at most two partial days are rewritten."""
        folders = [
            folder
            for folder in self._folders_in(period.days)
            if self._some_file(folder)
        ]
        partial_folders = [
            folder for folder in folders if not period.covers(Period.of_days(folder[0]))
        ]
        if partial_folders:
            self._overwrite_with_journal(
                self._stored_in(partial_folders).filter(~self._during(period)),
                partial_folders,
            )
        for folder in folders:
            if folder not in partial_folders:
                self._empty(folder)

    def compact(
        self, partitions: Collection, from_files: int = _FILE_COUNT_THRESHOLD
    ) -> None:
        """Compact the directories in ``partitions`` that have accumulated many small files from frequent appends."""

        def get_file_stats(folder: Folder) -> tuple[int, int]:
            return files.get_file_count_and_size(self.spark, self._path_of(folder))

        def is_fragmented(folder: Folder) -> bool:
            file_count, total_bytes = get_file_stats(folder)
            return (
                file_count >= from_files
                and total_bytes < file_count * _SMALL_FILE_BYTES
            )

        candidates = [
            partition
            for partition in partitions
            if get_file_stats((partition,))[0] >= from_files
        ]
        if fragmented := list(filter(is_fragmented, self._folders_in(candidates))):
            self._overwrite_with_journal(
                self._stored_in(fragmented).hint("rebalance", *self._levels), fragmented
            )

    def _stored(self, partitions: Collection | None) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return df if partitions is None else df.filter(self._within(partitions))

    def _stored_in(self, folders: Collection[Folder]) -> DataFrame:
        labels = [
            "/".join(str(value) for value in folder if value is not None)
            for folder in folders
        ]
        return self._stored({folder[0] for folder in folders}).filter(
            F.concat_ws("/", *self._levels).isin(labels)
        )

    def _path_of(self, folder: Folder) -> str:
        parts = (
            f"{level}={_NULL_PARTITION if value is None else value}"
            for level, value in zip(self._levels, folder)
        )
        return "/".join([self.path, *parts])

    def _folders_in(self, partitions: Collection) -> list[Folder]:
        if not self.spec.shard:
            return [(partition,) for partition in partitions]
        return [
            (partition, int(name.removeprefix("shard=")))
            for partition in partitions
            for name in files.list_visible_entries(
                self.spark, self._path_of((partition,))
            )
        ]

    def _some_file(self, folder: Folder) -> str | None:
        name = files.find_first_match(self.spark, self._path_of(folder), "[!._]*")
        return name and f"{self._path_of(folder)}/{name}"

    def _within(self, partitions: Collection) -> Column:
        column = F.col(self.spec.partition)
        in_partitions = column.isin(
            [partition for partition in partitions if partition is not None]
        )
        return in_partitions | column.isNull() if None in partitions else in_partitions

    def _counts_ms(self) -> bool:
        return self.spec.columns[self.spec.time] == "bigint"

    def _during(self, period: Period) -> Column:
        return (
            period.holds_ms(self.spec.time)
            if self._counts_ms()
            else period.holds_time(self.spec.time)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        if self.spec.time not in df.columns:
            return df
        return df.withColumn(
            self.spec.partition,
            (day_of_ms if self._counts_ms() else day_of)(self.spec.time),
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        typed = self._placed(df).selectExpr(
            *(f"CAST({name} AS {dtype}) {name}" for name, dtype in self.schema.items())
        )
        return (
            typed.selectExpr("*", f"zeroifnull(int({self.spec.shard})) shard")
            if self.spec.shard
            else typed
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = self._typed(df)
        sort_cols = [*self._levels, *self.spec.order]
        match self.spec.layout:
            case WriteLayout.COMPACT:
                return df.hint("rebalance", *self._levels)
            case WriteLayout.RANGES:
                return df.repartitionByRange(*sort_cols)
            case WriteLayout.DISTINCT_RANGES:
                return sorted_distinct(df, sort_cols)
            case WriteLayout.AS_ARRIVED:
                return df

    def _write(self, df: DataFrame, overwrite: bool) -> None:
        sorted_df = df.select(*self._stored_schema).sortWithinPartitions(
            *self._levels, *self.spec.order
        )
        with _TIMESTAMP_MICROS_OVERRIDE.applied(df.sparkSession):
            sorted_df.write.insertInto(self.name, overwrite)

    def _overwrite(self, df: DataFrame, folders: Collection[Folder]) -> None:
        old_files = list(map(self._some_file, folders))
        self._write(df, overwrite=True)
        # Every write generates new file names, so a directory that still contains an old file received no rows.
        for folder, old_file in zip(folders, old_files):
            if old_file and files.exists(self.spark, old_file):
                self._empty(folder)

    def _empty(self, folder: Folder) -> None:
        values = ("NULL" if value is None else f"'{value}'" for value in folder)
        partition_spec = (
            f"PARTITION ({', '.join(map(' = '.join, zip(self._levels, values)))})"
        )
        nulls = ", ".join(["NULL"] * len(self.spec.columns))
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {partition_spec} SELECT {nulls} WHERE false"
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_spec}")

    def _overwrite_with_journal(
        self, df: DataFrame, folders: Collection[Folder]
    ) -> None:
        """Stage ``df`` in the journal before overwriting, so that ``create`` can complete an interrupted overwrite."""
        staging = ScratchFolder(self.spark, self._journal, "rows")
        df.write.mode("append").parquet(staging.path)
        files.write_text(
            self.spark,
            self._pending_note,
            json.dumps([staging.path, list(folders)], default=str),
        )
        self._finish_rewrite()
        staging.remove()

    def _finish_rewrite(self) -> None:
        if journal_entry := files.read_text(self.spark, self._pending_note):
            staging_path, folders = json.loads(journal_entry)
            self._overwrite(
                self.spark.read.schema(to_ddl(self._stored_schema)).parquet(
                    staging_path
                ),
                folders,
            )
            files.write_text(self.spark, self._pending_note, "")
