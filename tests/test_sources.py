"""Test parsing of pages, extracts and landing files. All malformed input in this module is synthetic."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from fillgauge.functions.time import DAY_MS
from fillgauge.periods import Period
from fillgauge.schemas import INPUT_SCHEMAS, SWAP_FIELDS
from fillgauge.sources.exports import bad_lines, valid_lines, parse_lines
from fillgauge.sources.pages import (
    index_pages,
    latest_tick_versions_in_period,
    explode_page_ticks,
    parse_pages,
)
from fillgauge.sources.swaps import extract_swaps
from tests.rows import (
    DAY,
    MIDNIGHT_MS,
    csv_line,
    extract,
    make_input_df,
    page,
    make_page_body,
    swap,
    tick,
)
from tests.support import assert_same_rows

MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "<html>Bad gateway</html>",
    '{"id": 1, "time": 2}',
    '[{"id": 1, "time": 2}',
    '[{"id": 1, "time": 2}] trailing',
    '[{"id": 1, "time": 2}], "more": []',
    '[{"id": 1, "time": 2}]], "x": [1',
    '[{"id": 1, "time": 2}], [{"id": 1}]]}',
    '[{"id": 1, "time": 2},]',
    '[{"id": 1, "time": 2}, null]',
    '[{"id": 1, "time": 2}, 7]',
    '[[{"id": 1, "time": 2}]]',
    "[{'id': 1, 'time': 2}]",
    '[{"id": 1}]',
    '[{"id": "1", "time": 2}]',
    '[{"id": 1.5, "time": 2}]',
    '[{"id": 99999999999999999999, "time": 2}]',
    '[{"id": 1, "time": 2, "qty": "n/a"}]',
    '[{"id": 1, "time": 2, "qty": ""}]',
    '[{"id": 1, "time": 2, "qty": "1,5"}]',
    r'[{"id": 1, "time": 2, "qty": "1\u002c5"}]',
    r'[{"id": 1, "time": 2, "\u0071ty": "1,5"}]',
    '[{"id": 1, "time": 2, "qty": "NaN"}]',
    '[{"id": 1, "time": 2, "qty": 1e30}]',
    '[{"id": 1, "time": 2, "qty": true}]',
    '[{"id": 1, "time": 2, "qty": [1]}]',
    '[{"id": 1, "time": 2, "isBuyerMaker": "true"}]',
    '[{"id": 1, "time": 2, "isBuyerMaker": 1}]',
]


def test_any_parse_error_rejects_entire_page(spark):
    parsed_df = parse_pages(
        make_input_df(
            spark,
            "tick_pages",
            [page(*page_args) for page_args in enumerate(MALFORMED_BODIES)],
        )
    )
    assert [
        row.body
        for row in parsed_df.filter("reason IS NOT NULL").orderBy("page_id").collect()
    ] == MALFORMED_BODIES
    assert explode_page_ticks(parsed_df).isEmpty()


def test_quoted_and_unquoted_amounts_preserve_precision(spark):
    body = """ [ {"id": 7, "price": 12345678901234567.123456789012345678, "qty": "1E-18", "time": 5},
                 {"time": 6, "id": 8, "price": null, "isBestMatch": false, "other": {"id": [], "price": "1,5"}} ]\n"""
    ticks_df = explode_page_ticks(
        parse_pages(make_input_df(spark, "tick_pages", [page(1, body), page(2, "[]")]))
    )
    assert ticks_df.select(
        "position", "tick_id", "price", "qty", "is_best_match"
    ).collect() == [
        (1, 7, Decimal("12345678901234567.123456789012345678"), Decimal("1e-18"), None),
        (2, 8, None, None, False),
    ]


def test_page_ending_at_period_start_is_marked_needed(spark):
    spans = {
        "ends before": (-2, -1),
        "ends at the start": (-1, 0),
        "covers": (-1, DAY_MS),
        "after": (DAY_MS, DAY_MS),
    }
    pages = [
        page(0, [tick(1, first_ms), tick(2, last_ms)], symbol=name)
        for name, (first_ms, last_ms) in spans.items()
    ]
    index_df = index_pages(
        parse_pages(make_input_df(spark, "tick_pages", pages)), Period.of_days(DAY)
    )
    assert {row.symbol for row in index_df.collect() if row.needed} == {
        "ends at the start",
        "covers",
    }


def test_latest_tick_version_determines_its_day(spark):
    pages = [
        page(1, [tick(1, 5), tick(2, -5), tick(-(2**63), 5)]),
        page(2, [tick(1, -5), tick(2, 5), tick(2, 6)]),
    ]
    ticks_df = latest_tick_versions_in_period(
        explode_page_ticks(parse_pages(make_input_df(spark, "tick_pages", pages))),
        Period.of_days(DAY),
    )
    assert {row.tick_id: row.time_ms - MIDNIGHT_MS for row in ticks_df.collect()} == {
        2: 6,
        -(2**63): 5,
    }


def test_multi_day_extract_skips_same_mispartitioned_swaps_as_daily_extracts(spark):
    months = {"February": date(2024, 2, 1), "March": date(2024, 3, 1)}
    offsets_ms = {"28th": -DAY_MS, "29th": 0, "1st": DAY_MS}
    swaps = [
        swap(f"{day} in {name}", ms, block_month=months[name])
        for day, ms in offsets_ms.items()
        for name in months
    ]
    extracted_df = extract_swaps(
        make_input_df(spark, "swaps", swaps),
        Period.of_days(date(2024, 2, 28), date(2024, 3, 1)),
    )
    expected = {"28th in February", "29th in February", "29th in March", "1st in March"}
    assert {row.order_uid for row in extracted_df.collect()} == expected


def test_csv_round_trip_preserves_values(spark):
    swaps = [
        swap(
            "plain",
            12_000,
            "0.000000000000000001",
            "99999999999999999999.5",
            fee_atoms=Decimal(10**37),
        ),
        swap("non-characters", 0, trader="\uffff\ufffe1\ufffe0\ufffe\uffff"),
        swap(
            "odd text",
            0,
            trader=' "Zoë", \\ 東 ',
            order_type="#two\nlines",
            partial_fill=False,
        ),
    ]
    valid_df = valid_lines(
        parse_lines(make_input_df(spark, "swap_exports", extract(1, *swaps)))
    )
    assert_same_rows(
        valid_df.select(*SWAP_FIELDS).collect(),
        [[row[name] for name in SWAP_FIELDS] for row in swaps],
    )


def test_parses_alternative_value_formats(spark):
    line = csv_line(
        swap(
            "a", 0, fee="-1.5E-18", usd_value="2e3", partial_fill="tRuE", trader="EMPTY"
        )
    )
    [row] = valid_lines(
        parse_lines(
            make_input_df(
                spark, "swap_exports", extract(1, line.replace("EMPTY", '""'))
            )
        )
    ).collect()
    assert (row.fee, row.usd_value, row.partial_fill, row.trader) == (
        Decimal("-2e-18"),
        2000,
        True,
        None,
    )


def test_scientific_notation_is_validated_by_numeric_value(spark):
    values = {
        "1e+00001": 10,
        "0e99999999999": 0,
        "1e-99999999999": 0,
        f"0.{1:020000}e20000": 1,
        "1e99999999999": None,
    }
    lines = extract(1, *(swap(text[-12:], 0, fee=text) for text in values))
    valid_df = valid_lines(
        parse_lines(make_input_df(spark, "swap_exports", lines))
    ).select("order_uid", "fee")
    assert dict(valid_df.collect()) == {
        text[-12:]: value for text, value in values.items() if value is not None
    }


def test_invalid_lines_report_rejection_reason(spark):
    invalid_values = {
        "block_number": "1.0",
        "block_date": "2024-02-30",
        "block_time": "2024-02-29T00:00:00",
        "partial_fill": "yes",
        "units_sold": " 1",
        "fee": "1e20",
    }
    reasons = {
        csv_line(swap("a", 0, **{name: text})): f"unreadable_{name}"
        for name, text in invalid_values.items()
    }
    reasons |= dict.fromkeys(
        ["", "  ", "1,2", csv_line(swap("a", 0)) + ","], "wrong_field_count"
    )
    reasons[csv_line(swap("a", 0, tx_hash=None))] = "missing_key"
    invalid_df = bad_lines(
        parse_lines(make_input_df(spark, "swap_exports", extract(1, *reasons)))
    )
    assert {row.csv_line: row.reason for row in invalid_df.collect()} == reasons


def test_malformed_line_does_not_affect_next_line(spark):
    lines = [
        line
        for malformed in ('1,"unclosed', "1\uffff2,", "1\n2,")
        for line in (malformed, swap("sound", 0))
    ]
    parsed_df = parse_lines(
        make_input_df(spark, "swap_exports", extract(1, *lines)).coalesce(1)
    )
    assert [row.reason is None for row in parsed_df.collect()] == [False, True] * 3


def write_landing_files(
    landing_dir, swap_lines: list[str], tick_lines: list[str]
) -> tuple[str, str]:
    swaps_dir = landing_dir / "swaps"
    ticks_dir = landing_dir / "ticks" / "symbol=ETHUSDC"
    for directory, lines in ((swaps_dir, swap_lines), (ticks_dir, tick_lines)):
        directory.mkdir(parents=True)
        (directory / "landed").write_text("\n".join(lines), encoding="utf-8")
    return str(swaps_dir), str(ticks_dir.parent)


LANDING_SWAP_LINES = [
    ",".join(INPUT_SCHEMAS["swaps"]),
    csv_line(swap("a", 0, trader=' "Zoë",\n ')) + ",2024-02-01",
]
LANDING_TICK_LINES = [
    make_page_body([tick(1, 0, 2003), tick(2, 1)]),
    make_page_body([tick(3, 0, 2005)])[1:-1],
]


@pytest.mark.parametrize(
    "logical_time",
    [
        datetime(2024, 3, 1),
        datetime(2024, 3, 1, 9, 0, 0, 123456, tzinfo=UTC),
        datetime(2024, 3, 2, 1, tzinfo=timezone(timedelta(hours=2))),
    ],
)
def test_day_before_returns_last_complete_utc_day(logical_time):
    period = Period.day_before(logical_time)
    assert (period.days, period.start_ms, period.end_ms) == (
        [DAY],
        MIDNIGHT_MS,
        MIDNIGHT_MS + DAY_MS,
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError):
        Period.of_days(DAY, date(2024, 2, 1))
