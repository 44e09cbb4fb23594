"""A layered warehouse under one root directory, and the table definitions shared across jobs."""

import uuid
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from fillgauge import files, schemas
from fillgauge.scratch import create_scratch_folder
from fillgauge.sinks.table import SHARD_BY_SYMBOL, WriteLayout, Table, TableSpec

SWAP_ORDER = ("block_time", "order_uid", "tx_hash")
TAPE_ORDER = ("time_ms", "symbol", "tick_id")

# Swaps and ticks for a single trading pair, and the result of matching them.
RAW_SWAPS = TableSpec(
    "raw",
    "swaps",
    schemas.RAW_SWAPS,
    "block_time",
    SWAP_ORDER,
    WriteLayout.RANGES,
    revisions=(schemas.EXACT_SWAP_TYPES, schemas.NUMERIC_ATOMS),
)
RAW_TICKS = TableSpec(
    "raw",
    "ticks",
    schemas.RAW_TICKS,
    "time_ms",
    ("time_ms", "tick_id"),
    WriteLayout.RANGES,
)
STAGING = TableSpec(
    "staging",
    "price_improvements",
    schemas.PRICE_IMPROVEMENTS,
    "trade_ts",
    ("trade_ts",),
)

# Ticks for all symbols.
TAPE = TableSpec(
    "raw",
    "tape",
    schemas.INPUT_SCHEMAS["ticks"],
    "time_ms",
    TAPE_ORDER,
    WriteLayout.DISTINCT_RANGES,
    shard=SHARD_BY_SYMBOL,
)

# Quarantined input records, with the rejection reason.
REJECTED_FILLS = TableSpec(
    "quarantine",
    "fills",
    {**schemas.SWAP_FIELDS, "reason": "string"},
    time="block_time",
)
MALFORMED_PAGES = TableSpec(
    "quarantine",
    "pages",
    {**schemas.INPUT_SCHEMAS["tick_pages"], "reason": "string"},
    time="fetched_at",
)
MALFORMED_LINES = TableSpec(
    "quarantine",
    "lines",
    {"line_id": "bigint", "csv_line": "string", "reason": "string"},
    partition="run_id",
    partition_type="bigint",
)


class Warehouse:
    """Tables stored at ``<root>/<layer>/<table>`` and registered in Spark SQL as ``<prefix><layer>.<table>``.

    The file system is the source of truth, so a session with an empty catalog recovers tables from earlier sessions.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self._layers: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared directory for the lifetime of the Spark application."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the current version of the table defined by ``spec``, creating it and its layer if needed."""
        return self._open(spec, self.version(spec), spec.name)

    def version(self, spec: TableSpec) -> int:
        """Return the table's schema version: the number of revisions recorded as applied."""
        return sum(
            files.exists(self.spark, self._record_of(spec, n + 1))
            for n in range(len(spec.revisions))
        )

    def upgrade(self, spec: TableSpec, df: DataFrame) -> None:
        """Write ``df`` to a separate directory as the next schema version, then point the table name at it."""
        old_table = self.table(spec)
        version = self.version(spec) + 1
        new_table = self._open(spec, version, f"{spec.name}_v{version}")
        new_table.replace(
            df,
            new_table.partitions_of(new_table.read()) if new_table.has_files() else (),
        )
        for table in (new_table, old_table):
            self.spark.sql(f"DROP TABLE {table.name}")
        files.write_text(
            self.spark,
            self._record_of(spec, version),
            schemas.to_ddl(spec.revisions[version - 1]),
        )
        self.table(spec)

    def folder(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _record_of(self, spec: TableSpec, version: int) -> str:
        return self.folder(
            "control", "schema_versions", f"{spec.layer}.{spec.name}.{version}"
        )

    def _open(self, spec: TableSpec, version: int, name: str) -> Table:
        self._create_layer(spec.layer)
        folder = self.folder(
            spec.layer, f"{spec.name}_v{version}" if version else spec.name
        )
        return Table(
            self.spark,
            spec.at_version(version),
            f"{self.prefix}{spec.layer}.{name}",
            folder,
        ).create()

    def _create_layer(self, layer: str) -> None:
        if layer in self._layers:
            return
        database = self.prefix + layer
        folder = self.folder(layer)
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder",
                args={"folder": folder},
            )
        elif (
            location := unquote(self.spark.catalog.getDatabase(database).locationUri)
        ) != unquote(folder):
            raise ValueError(
                f"The database {database} lies in {location}, not in {folder}. Choose another prefix."
            )
        self._layers.add(layer)
