"""Test that streams produce the same tables regardless of arrival order, micro-batch boundaries and restarts."""

from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from fillgauge.concurrency import run_concurrently
from fillgauge.functions.time import DAY_MS, HOUR_MS, MINUTE_MS
from fillgauge.plans.baselines import score_nearest_within
from fillgauge.scratch import materialize
from fillgauge.sinks.table import Table
from fillgauge.sinks.warehouse import MALFORMED_PAGES, STAGING
from fillgauge.sources.pages import parse_pages
from fillgauge.sources.swaps import market_swaps
from fillgauge.sources.tables import stream_table
from fillgauge.streaming import quotes, swaps, ticks
from tests.rows import (
    DAY,
    OUT_OF_RANGE_TIMESTAMPS,
    MIDNIGHT_MS,
    make_arrow_table,
    make_input_df,
    make_input_dfs,
    market,
    offset_to_datetime,
    page,
    quote,
    swap,
    tick,
)
from tests.support import assert_same_rows, stopping_at


class LandingZone:
    """A landing directory for one input table and the streaming DataFrame that reads from it."""

    def __init__(self, spark, folder, name):
        folder.mkdir()
        self.stream = stream_table(spark, str(folder), name)
        self._name = name
        self._paths = (folder / f"{index}.parquet" for index in count())

    def deliver(self, *rows):
        path = next(self._paths)
        temp_path = path.with_name(f".{path.name}")
        pq.write_table(make_arrow_table(self._name, rows), temp_path)
        temp_path.rename(path)


@pytest.fixture
def landing(spark, tmp_path):
    return lambda name: LandingZone(spark, tmp_path / name, name)


def read_table_rows(warehouse, spec, *columns):
    return warehouse.table(spec).read().select(*columns).collect()


def test_out_of_order_page_does_not_overwrite_newer_ticks(warehouse, landing):
    page_source = landing("tick_pages")
    for batch in (
        [page(5, [tick(1, 0, 1), tick(2, 0, 1), tick(2, 0, 2)]), page(6, "[")],
        [
            page(3, [tick(1, 0, 3), tick(3, 0, 3)]),
            page(6, "["),
            page(7, [tick(2, -1, 4)]),
            page(1, [tick(1, 0)], "B"),
        ],
    ):
        page_source.deliver(*batch)
        ticks.ingest_pages(warehouse, page_source.stream).awaitTermination()
    expected = [("ETHUSDC", 1, 1), ("ETHUSDC", 2, 4), ("ETHUSDC", 3, 3), ("B", 1, 2000)]
    assert_same_rows(
        read_table_rows(warehouse, ticks.PAGED_TICKS, "symbol", "tick_id", "price"),
        expected,
    )
    assert read_table_rows(warehouse, MALFORMED_PAGES, "page_id") == [(6,)]


def test_minute_vwap_counts_late_and_duplicate_ticks_once_across_restart(
    warehouse, landing
):
    tick_source = landing("ticks")
    first = tick(63, 1_000, 10, qty=1)
    second = tick(-1, MINUTE_MS, 50)
    late = tick(64, 500, 20, qty=3)
    tick_source.deliver(
        first, first, second, tick(9, 0, qty=0), tick(10, 0, time_ms=None)
    )
    ticks.track_minute_vwap(warehouse, tick_source.stream).awaitTermination()
    tick_source.deliver(first, late, second)
    with stopping_at(Table, "apply"):
        ticks.track_minute_vwap(warehouse, tick_source.stream).awaitTermination()
    ticks.track_minute_vwap(warehouse, tick_source.stream).awaitTermination()
    vwap_rows = read_table_rows(
        warehouse, ticks.MINUTE_VWAP, "tick_count", "qty", "vwap", "last_ms"
    )
    assert_same_rows(
        vwap_rows,
        [(2, 4, 17.5, MIDNIGHT_MS + 1_000), (1, 1, 50.0, MIDNIGHT_MS + MINUTE_MS)],
    )


def test_late_ticks_update_stored_matches_including_across_midnight(
    spark, warehouse, landing
):
    swap_source = landing("swaps")
    tick_source = landing("ticks")
    markets_df = make_input_df(spark, "markets", [market()])

    def run_stream() -> list:
        swaps.match_streams(
            warehouse, swap_source.stream, tick_source.stream, markets_df
        ).awaitTermination()
        return sorted(
            read_table_rows(warehouse, swaps.MATCHES, "order_uid", "baseline_price")
        )

    swap_source.deliver(swap("a", 0), swap("b", 60_000), swap("c", 120_000))
    tick_source.deliver(tick(1, 5_000, 10), tick(2, 61_000, 20), tick(3, 130_000, 30))
    assert run_stream() == [("a", 10), ("b", 20), ("c", None)]

    swap_source.deliver(swap("b", 60_000), swap("d", 132_000))
    tick_source.deliver(tick(4, -5_000, 40), tick(2, 61_000, 20), tick(5, 61_000, 30))
    with stopping_at(Table, "upsert"):
        run_stream()
    assert run_stream() == [("a", 40), ("b", 25), ("c", None), ("d", 30)]


def test_late_ticks_materialize_only_swaps_with_changed_baseline(
    spark, warehouse, monkeypatch
):
    markets_df = make_input_df(spark, "markets", [market()])
    materialized_uids = set()

    def process_batch(swap_rows: list, tick_rows: list) -> None:
        swaps.absorb_trading(
            warehouse,
            markets_df,
            materialize(
                swaps.trading(*make_input_dfs(spark, swaps=swap_rows, ticks=tick_rows))
            ),
        )

    def materialize_spy(df):
        df = materialize(df)
        if "order_uid" in df.columns:
            materialized_uids.update(row.order_uid for row in df.collect())
        return df

    initial_swaps = [
        swap("settled", 0),
        swap("corrected", 60_000),
        swap("repeated", 120_000),
    ]
    initial_ticks = [tick(1, 1_000, 10), tick(2, 65_000, 20), tick(3, 121_000, 30)]
    late_swaps = [
        swap("beside", 60_000),
        swap("repeated", 120_000),
        swap("added", 120_000),
        swap("added", 120_000),
    ]
    late_ticks = [tick(4, 2_000, 40), tick(5, 61_000, 50)]
    process_batch(initial_swaps, initial_ticks)
    monkeypatch.setattr(swaps, "materialize", materialize_spy)
    process_batch(late_swaps, late_ticks)
    assert "corrected" in materialized_uids and "settled" not in materialized_uids

    all_swaps_df, all_ticks_df = make_input_dfs(
        spark, swaps=initial_swaps + late_swaps, ticks=initial_ticks + late_ticks
    )
    expected_df = score_nearest_within(
        market_swaps(all_swaps_df, markets_df), all_ticks_df
    )
    matches = read_table_rows(warehouse, swaps.MATCHES, *expected_df.columns)
    assert_same_rows(matches, expected_df.collect())
    assert sorted(row.baseline_price for row in matches) == [10, 30, 30, 50, 50]


def test_late_swap_can_replace_or_delete_staging_row(spark, warehouse, landing):
    swap_source = landing("swaps")
    ticks_df = make_input_df(spark, "ticks", [tick(1, 0, 2010), tick(2, 99_000)])

    def run_stream() -> list:
        swaps.track_daily_improvement(
            warehouse, swap_source.stream, ticks_df
        ).awaitTermination()
        return sorted(
            read_table_rows(
                warehouse, swaps.DAILY_FIGURES, "day", *swaps.DAILY_FIGURES.columns
            )
        )

    swap_source.deliver(
        swap("m", 0, sold=2000), swap("n", 12_000, sold=2002), swap("o", -DAY_MS)
    )
    assert [row[1:] for row in run_stream()] == [(1, 0, None), (2, 2, 9)]

    sell_swap = swap("b", -DAY_MS, 2000, 1, buy="USDC", sell="WETH")
    swap_source.deliver(swap("a", 0, sold=2008), swap("z", 12_000, sold=1), sell_swap)
    with stopping_at(Table, "replace"):
        run_stream()
    assert run_stream() == [(DAY, 2, 2, 5)]
    assert_same_rows(
        read_table_rows(warehouse, STAGING, "units_sold"), [(2008,), (2002,)]
    )


def test_latest_prices_apply_revisions_and_ignore_stale_quotes(warehouse, landing):
    quote_source = landing("feed_prices")
    for batch in (
        [quote(5, 0), quote(6, 0, feed="south"), quote(7, -DAY_MS, feed="east")],
        [
            quote(8, -1),
            quote(9, 1, price=0),
            quote(10, 0, feed="south"),
            quote(1, DAY_MS, feed="east"),
        ],
    ):
        quote_source.deliver(*batch)
        quotes.track_latest_prices(warehouse, quote_source.stream).awaitTermination()
    latest_quotes = read_table_rows(warehouse, quotes.LATEST_PRICES, "feed", "quote_id")
    assert sorted(latest_quotes) == [("east", 1), ("north", 5), ("south", 10)]


def test_stream_with_trigger_interval_keeps_running(warehouse, landing):
    quote_source = landing("feed_prices")
    query = quotes.track_latest_prices(warehouse, quote_source.stream, every="1 second")
    try:
        for quote_id in (1, 2):
            quote_source.deliver(quote(quote_id, quote_id))
            # Wait twice: the first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert read_table_rows(warehouse, quotes.LATEST_PRICES, "quote_id") == [
                (quote_id,)
            ]
    finally:
        query.stop()


def test_late_quote_merges_sessions_across_midnight(warehouse, landing):
    quote_source = landing("feed_prices")

    def assert_sessions(*expected):
        quotes.track_feed_sessions(warehouse, quote_source.stream).awaitTermination()
        sessions = read_table_rows(
            warehouse, quotes.FEED_SESSIONS, "first_at", "quote_count", "frozen"
        )
        assert_same_rows(
            sessions, [(offset_to_datetime(ms), *rest) for ms, *rest in expected]
        )

    quote_source.deliver(quote(1, -100_000), quote(2, 500_000), quote(3, 800_000.001))
    assert_sessions((-100_000, 1, False), (500_000, 1, False), (800_000.001, 1, False))
    quote_source.deliver(quote(4, 200_000), quote(2, 500_000))
    with stopping_at(Table, "_overwrite"):
        assert_sessions()
    assert_sessions((-100_000, 3, True), (800_000.001, 1, False))


def test_ticks_with_out_of_range_timestamps_are_stored_and_can_be_updated(
    spark, warehouse
):
    out_of_range_ticks = [
        tick(tick_id, 0, time_ms=ms)
        for tick_id, ms in enumerate(OUT_OF_RANGE_TIMESTAMPS)
    ]
    for tick_page in (page(1, out_of_range_ticks), page(2, [tick(0, 0)])):
        ticks.absorb_pages(
            warehouse, parse_pages(make_input_df(spark, "tick_pages", [tick_page]))
        )
    expected = enumerate([MIDNIGHT_MS, *OUT_OF_RANGE_TIMESTAMPS[1:]])
    assert_same_rows(
        read_table_rows(warehouse, ticks.PAGED_TICKS, "tick_id", "time_ms"), expected
    )


def test_incremental_batch_does_not_read_or_rewrite_earlier_partitions(
    spark, warehouse
):
    def process_batch(trade_offsets: range, quote_offsets: range) -> None:
        tick_rows = [tick(ms // 1_000, ms) for ms in trade_offsets]
        swaps_df, ticks_df = make_input_dfs(
            spark, swaps=[swap(str(ms), ms) for ms in trade_offsets], ticks=tick_rows
        )
        pages_df, quotes_df = make_input_dfs(
            spark,
            tick_pages=[page(trade_offsets[-1], tick_rows)],
            feed_prices=map(quote, quote_offsets, quote_offsets),
        )
        run_concurrently(
            spark,
            lambda: ticks.absorb_pages(warehouse, parse_pages(pages_df)),
            lambda: ticks.absorb_minute_ticks(warehouse, ticks_df),
            lambda: quotes.absorb_quotes(warehouse, quotes_df),
            lambda: swaps.absorb_trading(
                warehouse,
                make_input_df(spark, "markets", [market()]),
                swaps.trading(swaps_df, ticks_df),
            ),
        )

    process_batch(
        range(HOUR_MS - 7 * DAY_MS, DAY_MS, DAY_MS),
        range(-7 * DAY_MS, HOUR_MS + 1, 5 * MINUTE_MS),
    )
    all_files = Path(urlparse(warehouse.root).path).glob("*/*/day=*/**/*.parquet")
    earlier_files = [file for file in all_files if f"day={DAY}" not in file.parts]
    for file in earlier_files:
        file.write_text("Spoiled on purpose, so that reading this file fails.")

    process_batch(*[range(HOUR_MS + 1_000, HOUR_MS + 1_001)] * 2)
    assert len(earlier_files) >= 7 * 8 and all(file.exists() for file in earlier_files)
    table_specs = (
        ticks.PAGED_TICKS,
        ticks.MINUTE_VWAP,
        swaps.MATCHES,
        quotes.FEED_SESSIONS,
    )
    paged_ticks, [vwap_row], matches, [session] = (
        warehouse.table(spec).read([DAY]).collect() for spec in table_specs
    )
    assert (
        len(paged_ticks),
        vwap_row.tick_count,
        len(matches),
        session.quote_count,
    ) == (2, 2, 2, 7 * 288 + 14)
