"""Compare every entry point that can be expressed in plain SQL with its reference query in DuckDB."""

import pytest

from fillgauge import crosscheck
from fillgauge.catalog import discover_entry_points
from tests.support import assert_query_matches_sql

ENTRY_POINTS_WITH_SQL = sorted(
    discover_entry_points().keys() & crosscheck.find_statement_files().keys()
)
ENTRY_POINTS_WITHOUT_SQL = sorted(
    discover_entry_points().keys() - set(ENTRY_POINTS_WITH_SQL)
)


@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SQL)
def test_result_matches_reference_sql(spark, name, sample_dir, odd_dir, empty_dir):
    assert_query_matches_sql(
        spark,
        discover_entry_points()[name],
        crosscheck.load_statement(name),
        sample_dir,
        odd_dir,
        empty_dir,
    )


@pytest.mark.parametrize("name", ENTRY_POINTS_WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert discover_entry_points()[name](spark, empty_dir).collect() == []
