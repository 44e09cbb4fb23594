"""Helpers shared by the tests."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from fillgauge import crosscheck
from fillgauge.concurrency import run_concurrently
from fillgauge.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_reference_sql(name: str, data_dir: str) -> list[Row]:
    """Run the library's reference SQL statement ``name`` and return its rows."""
    columns, rows = run_sql(crosscheck.load_statement(name), data_dir)
    return [Row(*columns)(*row) for row in rows]


def group_rows(
    rows: Iterable, key: Callable[[object], Hashable]
) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


class SimulatedJobKill(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function to raise ``SimulatedJobKill`` on the given call, and assert that the block fails with it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def raise_or_delegate(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedJobKill("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, raise_or_delegate)
        yield


def _normalize_value(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    rows = [tuple(map(_normalize_value, row)) for row in rows]
    float_indexes = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def floats_last_sort_key(row: tuple) -> list[tuple]:
        indexes = sorted(range(len(row)), key=float_indexes.__contains__)
        return [(0,) if row[index] is None else (1, row[index]) for index in indexes]

    return sorted(rows, key=floats_last_sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-8)
    return one == other


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order. Only floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert result_df.columns == columns, f"{result_df.columns} is not {columns}"
    assert_same_rows(result_df.collect(), rows)


def assert_query_matches_sql(
    spark: SparkSession, query: Callable[..., DataFrame], sql: str, *data_dirs: str
) -> None:
    """Run ``assert_matches_sql`` concurrently for several data directories."""

    def check(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark, data_dir), sql, data_dir)
        except Exception as error:
            error.add_note(f"with the tables in {data_dir}")
            raise

    run_concurrently(spark, *(partial(check, data_dir) for data_dir in data_dirs))
