"""Batch jobs must produce the same tables regardless of reruns, interruptions and execution order."""

from datetime import timedelta

import pytest

from fillgauge import crosscheck
from fillgauge.functions.time import DAY_MS
from fillgauge.jobs import merges, replay, strict
from fillgauge.periods import Period
from fillgauge.sinks.table import Table
from fillgauge.sinks.warehouse import (
    MALFORMED_PAGES,
    RAW_SWAPS,
    RAW_TICKS,
    REJECTED_FILLS,
    STAGING,
    TAPE,
)
from fillgauge.sources.tables import read_table, read_tables
from tests.rows import DAY, extract, make_input_dfs, page, run, swap, tick, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_reference_sql,
    stopping_at,
)

NEXT_DAY = DAY + timedelta(days=1)
THREE_DAYS = Period.of_days(DAY - timedelta(days=1), NEXT_DAY)

SWAPS = [
    swap("a", 12_000),
    swap("a", 24_000, tx_hash="second fill"),
    swap("b", DAY_MS),
    swap("a", DAY_MS, tx_hash="c"),
]
PAGES = [
    page(
        1,
        [tick(1, 11_000, 2003), tick(2, 30_000), tick(3, DAY_MS), tick(4, DAY_MS + 1)],
    ),
    page(2, "<html>"),
]


def read_sorted_tables(
    warehouse, specs=(RAW_SWAPS, RAW_TICKS, STAGING, REJECTED_FILLS, MALFORMED_PAGES)
) -> list[list]:
    return [sorted(warehouse.table(spec).read().collect(), key=repr) for spec in specs]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("two_days"), swaps=SWAPS, tick_pages=PAGES
    )


def test_replay_recovers_from_interruption_before_staging(spark, warehouse, odd_dir):
    runs, lines, pages = read_tables(
        spark, odd_dir, "load_runs", "swap_exports", "tick_pages"
    )
    replay.replay_runs(warehouse, runs.filter("run_id IN (1, 2, 4)"), lines, pages)
    with stopping_at(replay, "stage_from_raw"):
        replay.replay_runs(warehouse, runs, lines, pages)
    assert sorted(replay.replay_runs(warehouse, runs, lines, pages)) == [DAY, NEXT_DAY]
    assert_matches_sql(
        replay.summarise_days(warehouse),
        crosscheck.load_statement("scheduled_run_replay"),
        odd_dir,
    )


def test_strict_load_is_atomic_per_batch(spark, warehouse):
    batches = [
        (DAY, [swap("a", 0), swap("b", 0)], "loaded"),
        (DAY, [swap("c", 0), swap("c", 0)], "rejected"),
        (DAY, [swap("c", 0), "1,2"], "rejected"),
        (NEXT_DAY, [swap("b", DAY_MS)], "rejected"),
        (DAY, [swap("a", 0)], "loaded"),
        (NEXT_DAY, [swap("b", DAY_MS)], "loaded"),
        (DAY, [], "loaded"),
    ]
    runs = [
        run(run_id, day, hours_late=48 * run_id)
        for run_id, (day, _, _) in enumerate(batches)
    ]
    lines = [
        line
        for run_id, (_, rows, _) in enumerate(batches)
        for line in extract(run_id, *rows)
    ]
    inputs = make_input_dfs(
        spark, load_runs=[*runs, run(9, NEXT_DAY, hours_late=999)], swap_exports=lines
    )
    outcomes = (
        strict.validate_and_load_batches(warehouse, *inputs).orderBy("run_id").collect()
    )
    assert [row.status for row in outcomes] == [
        *(status for *_, status in batches),
        "missing",
    ]
    assert [row.table_rows for row in outcomes] == [2, 2, 2, 2, 1, 2, 1, 1]
    assert [
        (row.order_uid, row.day)
        for row in warehouse.table(strict.ORDERS).read().collect()
    ] == [("b", NEXT_DAY)]


def test_tick_repair_merge_recovers_from_interruption(spark, warehouse, odd_dir):
    with stopping_at(Table, "_overwrite", call=2):
        merges.tick_repair_merge(spark, odd_dir, warehouse)
    merges.tick_repair_merge(spark, odd_dir, warehouse)
    expected = [row[:-1] for row in run_reference_sql("tick_repair_merge", odd_dir)]
    assert_same_rows(warehouse.table(TAPE).read().drop("day").collect(), expected)
