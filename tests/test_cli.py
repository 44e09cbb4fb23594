"""End-to-end CLI tests, from argument parsing to the written output."""

import uuid

import pyarrow.parquet as pq
import pytest

from fillgauge.catalog import discover_entry_points
from fillgauge.cli import main
from tests.rows import make_arrow_table, quote, tick, write_tables


@pytest.fixture
def prefix() -> str:
    return f"test_{uuid.uuid4().hex}_"


@pytest.fixture
def warehouse_options(spark, tmp_path, prefix) -> list[str]:
    return ["--warehouse", str(tmp_path / "warehouse"), "--prefix", prefix]


def test_help_lists_every_entry_point(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert discover_entry_points().keys() <= set(capsys.readouterr().out.split())


def test_delete_time_window_requires_start_and_end(capsys):
    with pytest.raises(SystemExit):
        main(["delete_time_window", "--data", "anywhere"])
    assert "--start, --end" in capsys.readouterr().err


def test_writes_result_as_parquet(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", ticks=[tick(1, 0), tick(5, 0)])
    main(["tick_id_gaps", "--data", data_dir, "--output", str(tmp_path / "gaps")])
    assert pq.read_table(tmp_path / "gaps")["missing_count"].to_pylist() == [3]


def test_stream_processes_available_data_and_terminates(
    spark, tmp_path, prefix, warehouse_options
):
    landing_dir = tmp_path / "feed_prices.parquet"
    landing_dir.mkdir()
    pq.write_table(
        make_arrow_table("feed_prices", [quote(1, 5), quote(2, 0)]),
        landing_dir / "first.parquet",
    )
    main(["stream", "latest_prices", "--data", str(tmp_path), *warehouse_options])
    assert [
        row.quote_id for row in spark.table(f"{prefix}live.latest_prices").collect()
    ] == [1]
