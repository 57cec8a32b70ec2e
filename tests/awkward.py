"""Generate a small synthetic test dataset with a high rate of edge cases.

Values are sampled from short lists, so ties, duplicates and boundary prices are common. The data is
skewed: one hot ticker accounts for a third of the rows.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from tests.support import DEFAULT_QUOTE

TICKERS = [
    "HOT",
    "AAA",
    "aaa",
    " AAA",
    "AAA ",
    "BBB",
    "BBB.B",
    "É",
    "Ｚ",
    "😀" * 10,
    "",
    "FLAT",
]
NAMES = [
    "Alpha",
    " Alpha ",
    "alpha",
    "Beta",
    "AAA",
    "",
    "  ",
    "😀" * 100,
    'Gamma\'s "A"\\',
]
MARKET_CAPS = [
    "12",
    "12.4",
    " 7 ",
    "-3.9",
    "2.5E12",
    "n/a",
    "",
    "1,234",
    "9223372036854775807",
]
MARKET_CAPS += ["9223372036854775808", "9007199254740993"]
INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "2024-02-30T10:00:00.0",
    "2024-03-10T02:30:00",
    "2024-03-10T24:00:00.0",
]
PRICES = [0.5, 1.0, 1.5, 20.0, 49.0, 50.0, 51.0, 120.0]
EDGE_CASE_NUMBERS = [None, None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0]
DOUBLE_COLUMNS = [
    name for name, value in DEFAULT_QUOTE.items() if isinstance(value, float)
]

# The date range includes New York's DST transition, when clocks skip from 02:00 to 03:00.
DAYS = [datetime(2024, 2, 14) + timedelta(days=n) for n in range(26)]
HOURS = [day.replace(hour=hour) for day in DAYS for hour in (2, 16)] + [
    DAYS[-1].replace(hour=23)
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    runs = _generate_runs(rng)
    symbols = [*TICKERS[:-2], "hot", "nobody", "é", "FLAT"]
    return {
        "stock": _with_duplicates(
            rng, [_generate_stock_row(rng, hour) for hour in HOURS for _ in range(24)]
        )
        + _generate_price_swing_rows(),
        "staged_stock": _with_duplicates(rng, _generate_staged_rows(rng)),
        "raw_quotes": _generate_raw_quotes(rng),
        "load_runs": runs,
        "api_responses": _with_duplicates(rng, _generate_responses(rng, runs)),
        "watchlist": [
            {"ord": ordinal, "symbol": rng.choice(symbols)}
            for ordinal in rng.sample(range(-9, 99), 31)
        ],
    }


def _format_hour_key(hour: datetime) -> str:
    return hour.strftime("%Y_%m_%d_%H_00")


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_quote(rng: random.Random, hour: datetime, dirt: float) -> dict:
    """Generate a quote, corrupting each field except the ticker with probability ``dirt``."""
    ticker = "HOT" if rng.random() < 1 / 3 else rng.choice(TICKERS)
    price = 20.0 if ticker == "FLAT" else rng.choice(PRICES)
    base_change = (
        (hour.day * 7) % 11 - 5 if ticker.startswith("BBB") else rng.randint(-3, 3)
    )
    trade_time = hour + timedelta(minutes=rng.choice([-600, -60, 0, 0, 30, 30, 200]))
    quote = {
        **DEFAULT_QUOTE,
        "ticker": ticker,
        "name": (
            rng.choice(NAMES)
            if rng.random() < dirt / 4
            else f"Issuer {ticker[:3].strip()}"
        ),
        "exchange_short": rng.choice(["EX0", "EX0", "ex0", ""]),
        "currency": rng.choice(["USD", "USD", "usd"]),
        "price": price,
        "day_high": price * rng.choice([1, 1.25, 1.5, 0.75]),
        "day_low": price * rng.choice([1, 0.75, 0.5]),
        "week_52_high": rng.choice([50.0, 150.0, 0.75]),
        "week_52_low": rng.choice([0.25, 1.0, 60.0]),
        "market_cap": rng.choice(MARKET_CAPS),
        "previous_close_price": rng.choice(PRICES),
        "day_change": (
            0.5
            if ticker == "FLAT"
            else base_change * (40.0 if rng.random() < 0.01 else 0.5)
        ),
        "volume": rng.choice([-1, 0, 0, 10, 10, 20, 35, 500]),
        "is_extended_hours_price": rng.random() < 0.15,
        "last_trade_time": trade_time.isoformat() + rng.choice([".0", ".000000", ".5"]),
    }
    for name in quote:
        if name != "ticker" and rng.random() < dirt:
            invalid_values = (
                INVALID_TIMESTAMPS + [None] if name.endswith("time") else [None]
            )
            quote[name] = rng.choice(
                EDGE_CASE_NUMBERS if name in DOUBLE_COLUMNS else invalid_values
            )
    return quote


def _generate_stock_row(rng: random.Random, hour: datetime) -> dict:
    quote = _generate_quote(rng, hour, dirt=0.06)
    timestamps = [
        None,
        hour,
        hour,
        hour + timedelta(minutes=30),
        hour + timedelta(hours=3),
    ]
    price, high, low = (quote[name] for name in ("price", "day_high", "day_low"))
    return {
        **quote,
        "hour_key": _format_hour_key(hour),
        "market_cap": rng.choice([None, -5, 0, 1000, 2**63 - 1, 2**62]),
        "previous_close_price_time": rng.choice(timestamps),
        "last_trade_time": rng.choice(timestamps),
        "insertion_date": rng.choice(timestamps),
        "batch_id": rng.choice([None, 1, hour.day]),
        "day_avg": (
            (high + low) / 2
            if None not in (high, low)
            else rng.choice(EDGE_CASE_NUMBERS)
        ),
        "price_percentage": (
            price * 100 if price and rng.random() < 0.9 else rng.choice([None, 1])
        ),
    }


def _generate_price_swing_rows() -> list[dict]:
    """Generate valid daily rows for one ticker: three weeks of stable prices, then a drop and a spike."""
    prices = [20.0, 21.0] * 11 + [10.0, 12.0, 48.0, 45.0, 46.0]
    base_row = {"ticker": "SWING", "day_low": 1.0, "day_high": 49.0}
    return [
        {
            **base_row,
            "hour_key": _format_hour_key(hour),
            "last_trade_time": hour,
            "previous_close_price": prev_price,
            "price": price,
        }
        for hour, prev_price, price in zip(HOURS[1::2], prices, prices[1:])
    ]


def _generate_staged_rows(rng: random.Random) -> list[dict]:
    hours = [*HOURS[-4:], datetime(2024, 4, 1, 10)]
    rows = [
        {**_generate_stock_row(rng, hour), "batch_id": 9}
        for hour in hours
        for _ in range(8)
    ]
    overrides = [
        {"ticker": None},
        {"ticker": "X" * 11, "name": "é" * 101},
        {"hour_key": None},
    ]
    overrides += [
        {"hour_key": "2024_03_10_16_00_00"},
        {"hour_key": f"{_format_hour_key(HOURS[-1])} ", "price": 500.0},
    ]
    return rows + [{**rows[0], **override} for override in overrides]


def _generate_raw_quotes(rng: random.Random) -> list[dict]:
    quotes = []
    for hour in [*HOURS[-4:], datetime(2024, 3, 11, 10)]:
        for _ in range(40):
            override = rng.choice(
                [{}] * 20 + [{"ticker": None}, {"currency": "X" * 11}]
            )
            quotes.append(
                {
                    **_generate_quote(rng, hour, 0.015),
                    **override,
                    "hour_key": _format_hour_key(hour),
                    "at": hour,
                }
            )
    quotes = _with_duplicates(rng, quotes)
    return [
        {
            **quote,
            "arrival_seq": seq,
            "received_at": quote["at"] + timedelta(minutes=seq % 3 * 30),
        }
        for quote, seq in zip(quotes, rng.sample(range(-50, 10**6), len(quotes)))
    ]


def _generate_runs(rng: random.Random) -> list[dict]:
    dates = [None] * 14 + [
        "2024-3-9",
        "2024-03-09",
        "",
        "2024-02-30",
        " 2024-03-09",
        "2024-03-09x",
    ]
    start_times = [
        hour + timedelta(minutes=minute)
        for hour in HOURS[-4:]
        for minute in (0, 30, 30)
    ]
    return [
        {
            "run_id": run_id,
            "started_at": rng.choice(start_times),
            "process_date": date,
            "run_type": "manual",
            "token": f"{rng.getrandbits(128):032x}",
        }
        for run_id, date in zip(rng.sample(range(100), len(dates)), dates)
    ]


def _generate_responses(rng: random.Random, runs: list[dict]) -> list[dict]:
    def build_body(hour: datetime, **overrides) -> str:
        quotes = [_generate_quote(rng, hour, 0.015) for _ in range(rng.randint(1, 3))]
        json_safe_quotes = [
            {
                name: v
                for name, v in q.items()
                if name not in DOUBLE_COLUMNS or math.isfinite(v or 0)
            }
            | overrides
            for q in quotes
        ]
        return json.dumps(
            {"data": json_safe_quotes + json_safe_quotes[:1]},
            indent=rng.choice([None, 1]),
        )

    hour = HOURS[-1]
    edge_cases = [
        (429, '{"error": {}}'),
        (None, None),
        (203, build_body(hour)),
        (200, '{"data": null}'),
    ]
    edge_cases += [
        (200, build_body(hour)[:-2]),
        (200, build_body(hour, price="1")),
        (200, '{"data": [1]}'),
    ]
    edge_cases += [
        (200, build_body(hour, ticker=None)),
        (200, build_body(hour, name="x" * 101)),
    ]
    edge_cases += [(200, build_body(hour, notes=[{"a": 1}], extra={}, market_cap=12.5))]
    unknown_run = {"run_id": 777, "started_at": hour}
    rows = []
    for run_idx, run in enumerate([*rng.sample(runs, len(runs) - 1), unknown_run]):
        started_at = run["started_at"]
        responses = [(200, build_body(started_at)) for _ in range(3)] + edge_cases[
            run_idx : run_idx + 1
        ]
        if run_idx == len(edge_cases):
            responses = [(200, '{"data": []}')]
        for group_id, (status, body) in enumerate(responses):
            rows.append(
                {
                    "run_id": run["run_id"],
                    "group_id": group_id,
                    "symbols": ",".join(rng.choices([*TICKERS, "hot", "é"], k=3)),
                    "status": status,
                    "received_at": started_at
                    + timedelta(minutes=rng.choice([0, 5, 10, 11, 45, 65])),
                    "body": body,
                }
            )
    return rows
