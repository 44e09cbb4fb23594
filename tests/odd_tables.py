"""Small synthetic tables of edge cases: nulls, duplicates, ties, zeros and malformed text.

Timestamps cluster around a few midnights on a coarse grid, so that rows often fall exactly on a window boundary.
"""

from collections.abc import Collection
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from fillgauge.functions.time import DAY_MS, HOUR_MS
from fillgauge.schemas import SWAP_KEY, TICK_KEY
from tests.rows import (
    DAY,
    address,
    amount,
    csv_line,
    extract,
    market,
    offset_to_datetime,
    page,
    make_page_body,
    quote,
    run,
    swap,
    tick,
)

_USD_PRICES = {"WETH": 2000, "USDC": 1, "KELP": 3, "MOSS": 40, "REED": 0.5, " weth": 7}
_MARKETS = [
    market(),
    market("KELPUSDC", "KELP"),
    market("MOSS/ETH é", "MOSS", "WETH"),
    market("USDCETH", "USDC", "WETH"),
    market("SILENT", "REED"),
]
_CLUSTER_CENTRES_MS = [
    -DAY_MS,
    -5 * HOUR_MS,
    0,
    0,
    12 * HOUR_MS,
    DAY_MS,
    DAY_MS,
    3 * DAY_MS,
]
_MALFORMED_BODIES = [
    None,
    "",
    "[]",
    '{"code": -1}',
    "<html>",
    '[{"id": 1, "time": 2, "qty": "n/a"}]',
    '[{"id": 1}]',
]


def _random_time_ms(rng: Random) -> int:
    return rng.choice(_CLUSTER_CENTRES_MS) + 2000 * rng.randint(-25, 25) * rng.choice(
        [1, 1, 1, 15]
    )


def _jitter_amount(rng: Random, value: float) -> Decimal:
    spread = rng.choice([0.002] * 12 + [0.2])
    return amount(f"{value * rng.uniform(1 - spread, 1 + spread):.9f}")


def _get_exchange_rate(market_row: dict) -> float:
    return (
        _USD_PRICES[market_row["base_token"]] / _USD_PRICES[market_row["quote_token"]]
    )


def _make_dirty_rows(
    rng: Random, rows: list[dict], required_columns: Collection[str]
) -> list[dict]:
    """Return ``rows`` shuffled and partly duplicated, with some values nulled, zeroed or negated."""

    def maybe_corrupt(column: str, value: object) -> object:
        if column in required_columns or rng.random() > 0.04:
            return value
        return (
            rng.choice([None, Decimal(0), -value])
            if isinstance(value, Decimal)
            else None
        )

    rows = [
        {column: maybe_corrupt(column, value) for column, value in row.items()}
        for row in rows
    ]
    rows += rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_swap(rng: Random, index: int) -> dict:
    buy, sell = rng.sample(
        ["WETH", "USDC"] if rng.random() < 0.5 else list(_USD_PRICES), 2
    )
    usd = rng.choice([5, 1000, 4000, 100_000])
    bought = amount(f"{usd / _USD_PRICES[buy]:.6f}")
    sold = _jitter_amount(rng, usd / _USD_PRICES[sell])
    return swap(
        f"order-{index % 170}",
        _random_time_ms(rng) + rng.choice([0] * 9 + [0.5, 1, 999.999]),
        bought,
        sold,
        buy,
        sell,
        tx_hash=f"tx-{index // rng.choice([1, 3])}-{index // 170}",
        block_number=rng.choice([index] * 9 + [2**40]),
        trader=rng.choice(["0xtrader", "0xTRADER"]) + str(rng.randrange(120)),
        order_type=rng.choice(["BUY", "SELL", "buy", " Sell "]),
        partial_fill=rng.random() < 0.3,
        fill_proportion=amount(rng.choice([1, 0.5, 0.49])),
        atoms_bought=rng.choice(
            [f"{bought * 10**6:.0f}"] * 6 + ["1e6", "9" * 78, "007"]
        ),
        atoms_sold=f"{sold * 10**9:.0f}",
        usd_value=amount(usd),
        surplus_usd=_jitter_amount(rng, 2),
        fee=_jitter_amount(rng, float(sold) / 1000),
        fee_atoms=Decimal(10) ** rng.choice([3, 25]),
        fee_usd=amount(rng.choice([0.5, 2.5, 2.4])),
    )


def _corrupt_labels(rng: Random, row: dict) -> dict:
    corruptions = [
        {"block_month": date(2024, 2, 1)},
        {"block_month": date(2024, 3, 1)},
        {"token_pair": "WETH-USDC"},
        {"token_pair": row["token_pair"].lower()},
        {"buy_token_address": row["buy_token_address"].upper()},
        {"buy_token": row["sell_token"]},
    ]
    return row | rng.choice(corruptions) if rng.random() < 0.3 else row


def _random_tick(rng: Random, index: int) -> dict:
    market_row = rng.choice([_MARKETS[0], *_MARKETS[:-1], market("UNLISTED")])
    return tick(
        index - 20 + (2**50 if index > 900 else 0),
        _random_time_ms(rng) + rng.choice([0, 0, 0, -1, 1]),
        _jitter_amount(rng, _get_exchange_rate(market_row)),
        rng.choice([0.25, 0.5, 1, 500]),
        market_row["symbol"],
        is_buyer_maker=rng.random() < 0.5,
    )


def _random_quote(rng: Random, quote_id: int) -> dict:
    market_row = rng.choice(_MARKETS)
    ms = _random_time_ms(rng) + rng.choice([0, 0, 0.001, 0.5])
    feed = rng.choice(["north", "south", "east", "North"])
    received_at = offset_to_datetime(ms + 2000 * rng.randint(-1, 9))
    return quote(
        quote_id,
        ms,
        _jitter_amount(rng, _get_exchange_rate(market_row)),
        feed,
        market_row["symbol"],
        received_at=received_at,
    )


def _random_pages(rng: Random, ticks: list[dict]) -> list[dict]:
    pages = []
    for page_id in range(40):
        symbol = rng.choice(["ETHUSDC", "ETHUSDC", "KELPUSDC"])
        page_ticks = rng.choices(
            [row for row in ticks if row["symbol"] == symbol], k=14
        )
        restated = [
            row | {"time_ms": row["time_ms"] + DAY_MS, "price": None}
            for row in page_ticks[:1]
        ]
        body = make_page_body(page_ticks + restated)
        body = rng.choice([body] * 15 + [body[:-9], *_MALFORMED_BODIES])
        pages.append(page(page_id, body, symbol, fetched_ms=rng.randrange(3 * DAY_MS)))
    return pages


def _random_exports(rng: Random, swaps: list[dict]) -> list[dict]:
    malformed_lines = [
        "",
        "1,2,3",
        csv_line(swaps[0]) + ",more",
        csv_line(swaps[1] | {"partial_fill": "maybe"}),
    ]
    deduplicated_swaps = list({row["order_uid"]: row for row in swaps}.values())
    restated = [
        row | {"usd_value": amount(12.5), "trader": 'with "quotes", and a comma'}
        for row in swaps[:40]
    ]
    return [
        *extract(1, *deduplicated_swaps),
        *extract(2, *rng.sample(swaps, 150), *malformed_lines),
        *extract(3, *rng.sample(swaps, 150), *restated),
        *extract(4, *deduplicated_swaps),
        *extract(5),
    ]


def _random_tables(rng: Random) -> dict[str, list[dict]]:
    swaps = _make_dirty_rows(
        rng,
        [_corrupt_labels(rng, _random_swap(rng, index)) for index in range(260)],
        SWAP_KEY,
    )
    ticks = [_random_tick(rng, index) for index in range(1000)]
    quotes = [_random_quote(rng, quote_id) for quote_id in range(700)]
    days = [DAY + timedelta(days=offset) for offset in (-1, 0, 0, 1, 1, 2)]
    return {
        "swaps": [row for row in swaps if not row["order_uid"].endswith("7")],
        "ticks": _make_dirty_rows(
            rng, [row for row in ticks if rng.random() < 0.9], TICK_KEY
        ),
        "tick_pages": _random_pages(rng, ticks),
        "swap_exports": _random_exports(rng, swaps),
        "feed_prices": _make_dirty_rows(
            rng, quotes, ["feed", "symbol", "quote_id", "received_at"]
        ),
        "load_runs": [
            run(run_id, day, hours_late=run_id)
            for run_id, day in enumerate(days, start=1)
        ],
        "markets": _MARKETS,
        "tokens": [
            {
                "token_address": address(token),
                "token_symbol": token,
                "token_decimals": decimals,
            }
            for token, decimals in {
                "WETH": 9,
                "USDC": 6,
                "KELP": None,
                "MOSS": 0,
            }.items()
        ],
    }


def _make_boundary_rows() -> dict[str, list[dict]]:
    """Build boundary cases that random data is unlikely to hit. The trades are isolated on a separate day."""
    first_tick_ms = -3 * DAY_MS + HOUR_MS
    last_run_ms = DAY_MS + 12 * HOUR_MS
    return {
        "ticks": [
            tick(5_000, first_tick_ms, 2001),
            tick(5_001, first_tick_ms + HOUR_MS, 2002),
        ],
        "swaps": [
            swap("as a silence begins", first_tick_ms, sold=1991),
            swap("as a silence ends", first_tick_ms + HOUR_MS, sold=1992),
            swap("whose band begins with the tape", first_tick_ms + 9_999, sold=1993),
            swap(
                "filed under the next month",
                first_tick_ms + 1,
                sold=1994,
                block_month=date(2024, 3, 1),
            ),
        ],
        "tick_pages": [
            page(100, [tick(6_000, -1), tick(6_001, 0)], fetched_ms=last_run_ms)
        ],
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    boundary_rows = _make_boundary_rows()
    return {
        name: rows + boundary_rows.get(name, [])
        for name, rows in _random_tables(Random(seed)).items()
    }
