"""JDBC sink for SQL tables whose rows are replaced by time period."""

import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from fillgauge.periods import Period
from fillgauge.schemas import Schema

URL_SETTING = "spark.fillgauge.database.url"

# Maps supported Spark types to standard SQL types. Strings and decimals are handled separately.
_SQL_TYPES = {
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}
_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")

# The class of SQLSTATE codes that includes "no such table".
_UNKNOWN_OBJECT_SQLSTATE_CLASS = "42"


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` are passed through to JDBC, and ``connections`` caps concurrent connections.

    String columns are limited to ``text_length`` UTF-16 code units so that they can be used as keys.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_length: int = 32_000

    @classmethod
    def embedded(cls, spark: SparkSession) -> Self:
        """Return a new in-memory Derby database for local testing. It is only visible inside Spark's JVM."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Executors cannot reach an embedded database. Set {URL_SETTING} to a JDBC URL."
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    @classmethod
    def of_session(cls, spark: SparkSession) -> Self:
        """Return the database configured for the session, falling back to an embedded one."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(url) if url else cls.embedded(spark)

    def sql_type(self, dtype: str) -> str:
        """Map a Spark type to a SQL type. Decimals keep their scale, even if their precision has to be capped."""
        if decimal := _DECIMAL.fullmatch(dtype):
            max_precision = 31 if self.url.startswith("jdbc:derby:") else 38
            return f"DECIMAL({min(int(decimal[1]), max_precision)},{decimal[2]})"
        return (
            f"VARCHAR({self.text_length})" if dtype == "string" else _SQL_TYPES[dtype]
        )

    def unchanged(self, name: str, dtype: str) -> Column:
        """Cast a column for storage, failing the job if a value does not fit its ``sql_type`` losslessly."""
        value = F.col(name)
        stored = value.try_cast(
            self.sql_type(dtype) if _DECIMAL.fullmatch(dtype) else dtype
        )
        if dtype == "string":
            stored = F.when(
                F.length(F.encode(stored, "UTF-16BE")) <= 2 * self.text_length, stored
            )
        error = F.raise_error(
            f"A value of {name} does not fit into {self.sql_type(dtype)}."
        )
        return (
            F.when(stored.cast(dtype).eqNullSafe(value), stored)
            .otherwise(error)
            .alias(name)
        )


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


@dataclass(frozen=True)
class DatabaseTable:
    """A table with the given ``schema`` and primary ``key``. ``time`` names a timestamp or epoch-millisecond column."""

    spark: SparkSession
    database: Database
    name: str
    schema: Schema
    time: str
    key: Sequence[str]

    def creating(self) -> list[str]:
        """Return the DDL statements that create the table and index its time column."""
        columns = ", ".join(
            f'"{name}" {self.database.sql_type(dtype)}'
            for name, dtype in self.schema.items()
        )
        table_ddl = f"CREATE TABLE {self.name} ({columns}, PRIMARY KEY ({_quote_identifiers(self.key)}))"
        index_ddl = f'CREATE INDEX {self.name}_by_time ON {self.name} ("{self.time}")'
        return [table_ddl] if self.key[0] == self.time else [table_ddl, index_ddl]

    def replacing(self, periods: Sequence[Period] | None, staging: str) -> list[str]:
        """Return the statements that replace the rows in ``periods``, or all rows, from the ``staging`` table.

        A task retried after its commit loads its rows twice, so the insert deduplicates with ``DISTINCT``.
        """
        conditions = (
            [""]
            if periods is None
            else [f" WHERE {self._during(period)}" for period in periods]
        )
        values = ", ".join(
            f'CAST("{name}" AS {self.database.sql_type(dtype)})'
            for name, dtype in self.schema.items()
        )
        insert = f"INSERT INTO {self.name} ({_quote_identifiers(self.schema)}) SELECT DISTINCT {values} FROM {staging}"
        return [
            *(f"DELETE FROM {self.name}{condition}" for condition in conditions),
            insert,
        ]

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not self._exists():
            self._execute(*self.creating())

    def replace(self, df: DataFrame, periods: Sequence[Period] | None = None) -> None:
        """Delete the rows in ``periods`` (default: all rows) and insert ``df`` in a single transaction.

        Executors write to a staging table unique to this call, so readers never see a partial load.
        """
        staging = f"{self.name}_{uuid.uuid4().hex[:12]}"
        typed = df.select(
            *(
                self.database.unchanged(name, dtype)
                for name, dtype in self.schema.items()
            )
        )
        self._append(typed.limit(0), staging)
        try:
            self._append(
                typed.repartition(self.database.connections, *self.key), staging
            )
            self._execute(*self.replacing(periods, staging))
        finally:
            self._execute(f"DROP TABLE {staging}")

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by time range, and cast it to the schema."""
        bounds_query = f'(SELECT MIN("{self.time}") AS low, MAX("{self.time}") AS high FROM {self.name}) extremes'
        low, high = (
            self._reader(bounds_query)
            .load()
            .selectExpr("string(low)", "string(high)")
            .first()
        )
        reader = self._reader(self.name)
        if low != high:
            reader.options(partitionColumn=self.time, lowerBound=low, upperBound=high)
            reader.options(numPartitions=self.database.connections)
        return reader.load().select(
            *(F.col(name).cast(dtype) for name, dtype in self.schema.items())
        )

    def _during(self, period: Period) -> str:
        start, end = period.start_ms, period.end_ms
        if self.schema[self.time] == "timestamp":
            # JDBC stores timestamps in the JVM's time zone, so the JVM must format the bounds too.
            start, end = (
                f"'{self.spark._jvm.java.sql.Timestamp(ms).toString()}'"
                for ms in (start, end)
            )
        return f'"{self.time}" >= {start} AND "{self.time}" < {end}'

    def _reader(self, table: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self.database.properties, url=self.database.url, dbtable=table
        )

    def _append(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(
            self.database.url,
            table,
            mode="append",
            properties=dict(self.database.properties),
        )

    def _exists(self) -> bool:
        try:
            self._execute(f"SELECT 1 FROM {self.name} WHERE 1 = 0")
        except Py4JJavaError as error:
            if not str(error.java_exception.getSQLState()).startswith(
                _UNKNOWN_OBJECT_SQLSTATE_CLASS
            ):
                raise
            return False
        return True

    def _execute(self, *statements: str) -> None:
        """Run ``statements`` in a single transaction. Spark's JDBC writer can only append to or drop whole tables."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.database.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.database.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise
