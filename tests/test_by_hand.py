"""Test reports and analytics queries on small synthetic datasets against hand-computed results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    body,
    make_dataframe,
    quote,
    make_response,
    run,
    values,
    write_tables,
)
from tickerloom.catalog import find_queries
from tickerloom.quality.schedule import missed_snapshots
from tickerloom.schema import STOCK
from tickerloom.workspace import scratch_scope

NAN, INF = math.nan, math.inf
CASES = {}


def day(day_num):
    return f"2024_01_{day_num:02}"


def hour(day_num, at=10):
    return f"{day(day_num)}_{at:02}_00"


def row(ticker, day_num, price=None, at=10, minute=None, **extra_fields):
    trade_time = None if minute is None else datetime(2024, 1, day_num, at, minute)
    return {
        "ticker": ticker,
        "hour_key": hour(day_num, at),
        "price": price,
        "last_trade_time": trade_time,
        **extra_fields,
    }


def make_daily_series(ticker, column, daily_values, **extra_fields):
    """Build one row per day for a ticker, starting on the first of the month."""
    return [
        row(ticker, n, **{column: value}, **extra_fields)
        for n, value in enumerate(daily_values, 1)
    ]


def evening(ticker, day_num, price, at=18):
    return row(ticker, day_num, price, at, is_extended_hours_price=True)


def register_case(name, expected, **tables):
    CASES[name] = tables, expected


register_case(
    "daily_bars",
    [
        ("A", day(1), 7.0, 9.0, 3.0, 4.0, 50, 2),
        ("a", day(1), 1.0, 1.0, 1.0, 1.0, None, 1),
    ],
    stock=[
        row("A", 1, 7.0, volume=50),
        row("A", 1, 9.0, minute=1, volume=10),
        *[row("A", 1, 4.0, at=16, minute=5)] * 2,
        row("A", 1, 3.0, at=16, minute=5),
        *(
            row("A", 1, invalid_price, at=17, volume=99)
            for invalid_price in (0.0, NAN, INF, None)
        ),
        evening("A", 1, 20.0),
        row("a", 1, 1.0, volume=-1),
    ],
)
register_case(
    "max_drawdown",
    [
        ("BACK", 0.5, day(1), day(3), day(4)),
        ("DOWN", 0.75, day(2), day(3), None),
        ("FLAT", 0.0, None, None, None),
    ],
    stock=make_daily_series("BACK", "price", [8.0, 8.0, 4.0, 8.0, 4.0])
    + make_daily_series("DOWN", "price", [2.0, 4.0, 1.0, 3.9])
    + make_daily_series("FLAT", "price", [1.0, 1.0, 2.0]),
)
# FAST, SLOW and FLAT sum to 3n + 3 each day, so the market average is n + 1. NINE is one day short of the minimum.
register_case(
    "market_beta",
    [
        ("FAST", 10, 4.0, -4.0, 1.0),
        ("FLAT", 10, 0.0, 3.0, None),
        ("SLOW", 10, -1.0, 1.0, -1.0),
    ],
    stock=make_daily_series("FAST", "day_change", [4.0 * n for n in range(10)])
    + make_daily_series("SLOW", "day_change", [-1.0 * n for n in range(10)])
    + make_daily_series("FLAT", "day_change", [3.0] * 10) * 2
    + make_daily_series("NINE", "day_change", [n + 1.0 for n in range(9)] + [NAN]),
)
_VALID_DAY_RANGE = {"day_low": 1.0, "day_high": 100.0}
register_case(
    "split_adjusted_closes",
    [
        ("A", day(1), 100.0, False, 0.125, 12.5),
        ("A", day(2), 10.0, True, 0.25, 2.5),
        ("A", day(3), 10.0, False, 0.25, 2.5),
        ("A", day(4), 3.0, True, 1.0, 3.0),
        ("GAP", day(1), 50.0, False, 1.0, 50.0),
        ("GAP", day(3), 5.0, False, 1.0, 5.0),
    ],
    stock=[
        row(
            ticker,
            day_num,
            price,
            previous_close_price=previous_close,
            **_VALID_DAY_RANGE,
        )
        for ticker, day_num, price, previous_close in [
            ("A", 1, 100.0, 1.0),
            ("A", 2, 10.0, 50.0),
            ("A", 3, 10.0, 7.0),
            ("A", 4, 3.0, 2.5),
            ("A", 5, 101.0, 3.0),
            ("GAP", 1, 50.0, 50.0),
            ("GAP", 3, 5.0, 5.0),
        ]
    ],
)
register_case(
    "price_jump_check",
    [
        (seq, "A", hour(3), price, hour(1), 10.0, price / 10)
        for seq, price in ((3, 11.5), (4, 11.5), (5, 8.0))
    ],
    stock=[
        row("A", 1, 99.0),
        row("A", 1, 10.0, minute=0),
        row("A", 2, NAN),
        row("A", 3, 11.5),
        row("B", 3, 1.0),
    ],
    raw_quotes=[
        {"arrival_seq": seq, "ticker": ticker, "hour_key": hour(3), "price": price}
        for seq, (ticker, price) in enumerate(
            [
                ("A", 11.0),
                ("A", 9.0),
                ("A", INF),
                ("A", 11.5),
                ("A", 11.5),
                ("A", 8.0),
                ("B", 9.0),
                (None, 9.0),
            ]
        )
    ],
)
register_case(
    "load_preview",
    [(hour(1), 6, 5, 1, 3, 1, 4, 2), (hour(2), 0, 1, 1, 0, 0, 0, 0)],
    stock=[
        row(t, 1, p)
        for t, p in [
            ("A", NAN),
            ("A", NAN),
            ("B", None),
            ("C", 1.0),
            ("D", 1.0),
            ("D", 2.0),
        ]
    ],
    staged_stock=[
        row(t, 1, p)
        for t, p in [
            ("A", NAN),
            ("B", None),
            ("C", 1.0),
            ("C", 2.0),
            ("d", 1.0),
            (None, 1.0),
        ]
    ]
    + [row("A", 2), {"ticker": "A"}],
)
_ON_TIME = datetime(2024, 1, 1, 10, 59)
_LATE = datetime(2024, 1, 1, 11)
register_case(
    "batch_audit",
    [
        (hour(1), 7, 3, 2, 1, _ON_TIME, _LATE, 1, 2, True),
        (hour(1), None, 1, 1, 1, _ON_TIME, _ON_TIME, 1, None, False),
        (hour(2), 7, 1, 1, 1, None, None, 1, 2, False),
    ],
    stock=[
        row("A", 1, NAN, batch_id=7, insertion_date=inserted_at)
        for inserted_at in (_ON_TIME, _ON_TIME, _LATE)
    ]
    + [row("B", 1, insertion_date=_ON_TIME), row("A", 2, batch_id=7)],
)
register_case(
    "snapshot_returns",
    [
        ("A", hour(1), 2.0, None, None, None, None),
        ("A", hour(9), 3.0, hour(1), 2.0, 0.5, math.log(1.5)),
    ],
    stock=[
        row("A", 1, 9.0),
        row("A", 1, 2.0, minute=0),
        row("A", 2, -1.0),
        *[row("A", 9, 3.0)] * 2,
    ],
)
register_case(
    "filled_price_grid",
    [
        ("A", hour(2), 5.0, hour(2), 0),
        ("A", hour(4), 5.0, hour(2), 1),
        ("A", hour(9), 6.0, hour(9), 0),
    ],
    stock=[
        row("NONE", 1),
        row("A", 2, 5.0),
        row("A", 2, 4.0),
        row("A", 4, NAN),
        row("A", 9, 6.0),
    ],
)
register_case(
    "after_hours_moves",
    [("A", day(1), 8.0, hour(1, 20), 10.0, 0.25)],
    stock=[row("A", 1, 8.0, 16), evening("A", 1, 9.0), evening("A", 1, 10.0, 20)]
    + [row("SAME", 1, 8.0, 16), evening("SAME", 1, 9.0, 16), evening("ONLY", 1, 9.0)],
)
register_case(
    "daily_weighted_price",
    [("A", day(1), 40, 3.5), ("IDLE", day(1), 0, None)],
    stock=[
        row("A", 1, price, at, volume=volume)
        for price, at, volume in [(2.0, 10, 10), (9.0, 12, 5), (4.0, 14, 40)]
    ]
    + [row("A", 1, 9.0, 16, volume=-1), row("IDLE", 1, 9.0, volume=0)],
)
register_case(
    "top_movers",
    [(day(1), "gainer", n + 1, ticker, 1.0) for n, ticker in enumerate("ABCDEFGHIJ")]
    + [(day(1), "loser", 1, "z", -2.0)],
    stock=[row(ticker, 1, day_change=1.0) for ticker in "aABCDEFGHIJ"]
    + [
        row("z", 1, day_change=9.0),
        row("z", 1, at=12, day_change=-2.0),
        row("y", 1, day_change=0.0),
    ]
    + [row("x", 1, day_change=INF)],
)
register_case(
    "market_breadth",
    [("X", day(1), 2, 0, 1, 2), ("X", day(2), 0, 1, 0, 1), ("Y", day(2), 1, 0, 0, 1)],
    stock=[
        row(ticker, day_num, at=at, day_change=change, exchange_short=exchange)
        for ticker, day_num, at, change, exchange in [
            ("A", 1, 10, 1.0, "X"),
            ("B", 1, 10, 1.0, "X"),
            ("C", 1, 10, -0.0, "X"),
            ("D", 1, 10, -1.0, None),
            ("A", 2, 10, -1.0, "X"),
            ("B", 2, 10, -1.0, "X"),
            ("B", 2, 12, 1.0, "Y"),
        ]
    ],
)
register_case(
    "breach_episodes",
    [
        ("A", hour(1), hour(3), "sell", 2, 70.0, False),
        ("A", hour(5), hour(5), "sell", 1, 51.0, False),
        ("A", hour(6), hour(7), "buy", 2, 0.25, True),
    ],
    stock=make_daily_series("A", "price", [60.0, None, 70.0, 50.0, 51.0, 0.25, 0.5])
    + [row("B", 1, 1.0)],
)
register_case(
    "volume_spikes",
    [("A", day(12), 46, 15.0, 46 / 15)],
    stock=make_daily_series("A", "volume", [10] * 5 + [-1] + [20] * 5 + [46])
    + make_daily_series("JUST", "volume", [10] * 10 + [30])
    + make_daily_series("ZERO", "volume", [0] * 10 + [30])
    + make_daily_series("NEW", "volume", [1] * 9 + [30]),
)
register_case(
    "rolling_volatility",
    [
        ("A", day(2), 1, None),
        ("A", day(4), 2, 0.0),
        ("A", day(5), 3, math.log(2) * math.sqrt(4 / 3 * 252)),
    ],
    stock=make_daily_series("A", "price", [1.0, 2.0, None, 4.0, 2.0]),
)
register_case(
    "snapshot_gaps",
    [("A", hour(3), hour(8), 2)],
    stock=[row("ALL", n) for n in (1, 2, 3, 8, 9, 10)]
    + [row("A", 2), row("A", 9), row("A", 9)],
)
register_case(
    "snapshot_changes",
    [(hour(5), hour(1), 1, 2, 1, 2)],
    stock=[
        row(t, 1, p)
        for t, p in [("A", NAN), ("B", None), ("C", 1.0), ("D", 1.0), ("E", 1.0)]
    ]
    + [
        row(t, 5, p)
        for t, p in [
            ("A", NAN),
            ("A", NAN),
            ("B", None),
            ("C", 1.0),
            ("C", None),
            ("d", 1.0),
        ]
    ],
)
register_case(
    "stale_quotes",
    [("A", 4, 2, 7200.0, hour(2), hour(3))],
    raw_quotes=[
        quote(
            ticker,
            arrival_seq=n,
            hour_key=hour(n),
            received_at=datetime(2024, 1, 1, 12),
            last_trade_time=f"2024-01-01T{trade_time}",
        )
        for n, (ticker, trade_time) in enumerate(
            [
                ("A", "11:00:00.0"),
                ("A", "10:59:59.5"),
                ("A", "10:00:00.0"),
                ("A", "23:00:00.0"),
                ("A", "01:00"),
                ("B", "11:30:00.0"),
            ],
            1,
        )
    ],
)
register_case(
    "previous_close_check",
    [("A", day(3), day(2), 25.0, 50.0, 2.0)],
    stock=[
        row(ticker, day_num, price, previous_close_price=previous_close)
        for ticker, day_num, price, previous_close in [
            ("A", 1, 101.0, 1.0),
            ("A", 2, 50.0, 100.0),
            ("A", 3, 9.0, 25.0),
            ("GAP", 1, 9.0, 9.0),
            ("GAP", 3, 9.0, 1.0),
        ]
    ],
)
register_case(
    "listing_history",
    [
        ("A", 1, "Alpha", "X", "USD", hour(1), hour(4)),
        ("A", 2, "ALPHA", "X", "USD", hour(4), hour(5)),
        ("A", 3, "Alpha", "X", "USD", hour(5), None),
    ],
    stock=make_daily_series(
        "A",
        "name",
        ["Alpha", "", "Alpha", "ALPHA", "Alpha", None],
        exchange_short="X",
        currency="USD",
    ),
)
register_case(
    "year_range_breakouts",
    [
        ("A", day(1), "high", hour(1, 12), 2, 12.0),
        ("A", day(1), "low", hour(1, 16), 1, 1.0),
    ],
    stock=[
        row("A", 1, price, at, week_52_high=10.0, week_52_low=2.0)
        for price, at in [
            (10.0, 10),
            (11.0, 12),
            (12.0, 12),
            (11.0, 14),
            (2.0, 15),
            (1.0, 16),
        ]
    ]
    + [row("B", 1, 5.0, week_52_high=-INF, week_52_low=NAN)],
)
# 2024-01-01 is a Monday. The feed stops after 14:00, and a run is triggered at 18:00.
register_case(
    "missed_snapshots",
    [
        (hour(1, 14), "short", 3, 4.5),
        (hour(1, 16), "missing", 0, 4.0),
        (hour(1, 18), "missing", 0, 4.0),
    ],
    stock=[
        row(t, 1, at=at)
        for at, tickers in [(10, "ABCDE"), (12, "ABCD"), (14, "ABCC")]
        for t in tickers
    ],
    load_runs=[run(1, 10) | {"started_at": datetime(2024, 1, 1, 18)}],
)
register_case(
    "run_latency",
    [(1, 3, 1, 120.0, 3252.0, 3600.0)],
    load_runs=[run(1, 10), run(2, 12)],
    api_responses=[
        make_response(
            run_id, group, body(), received_at=datetime(2024, 1, 2, *hour_minute)
        )
        for run_id, group, hour_minute in [
            (1, 0, (10, 1)),
            (1, 0, (10, 1)),
            (1, 1, (10, 2)),
            (1, 2, (11, 0)),
            (9, 0, (9, 0)),
        ]
    ],
)
register_case(
    "lean_watchlist",
    [
        (1, "AAA", 2, 10, True),
        (5, "GONE", 1, 10, False),
        (6, "SHY", 1, 9, True),
        (7, "NEW", 1, 0, True),
    ],
    watchlist=[
        {"ord": n, "symbol": s}
        for n, s in [
            (3, "AAA"),
            (1, " aaa"),
            (4, " "),
            (5, "GONE"),
            (6, "SHY"),
            (7, "NEW"),
        ]
    ],
    api_responses=[
        make_response(
            n, 0, body(quote("AAA")), symbols="AAA,GONE,SHY" if n else "AAA,GONE"
        )
        for n in range(10)
    ],
)
# The previous 20 closes have a median of 10 and a median absolute deviation (MAD) of 1.
_OUTLIER_MAD_MULTIPLIER = 3 * 1.4826
register_case(
    "band_alerts",
    [
        (
            t,
            day(21),
            side,
            close,
            10 - _OUTLIER_MAD_MULTIPLIER,
            10 + _OUTLIER_MAD_MULTIPLIER,
        )
        for t, side, close in [("UP", "sell", 14.5), ("DOWN", "buy", 5.5)]
    ],
    stock=make_daily_series("UP", "price", [9.0, 11.0] * 10 + [14.5])
    + make_daily_series("DOWN", "price", [9.0, 11.0] * 10 + [5.5])
    + make_daily_series("CALM", "price", [9.0, 11.0] * 10 + [14.4])
    + make_daily_series("NEW", "price", [9.0] * 19 + [99.0]),
)


def make_level_series(ticker, *subsequent_levels):
    """Build 20 days at cumulative return level 1, followed by the given levels, with a constant quoted price."""
    levels = [1.0] * 20 + list(subsequent_levels)
    level_pairs = zip([1.0, *levels], levels)
    return [
        row(
            ticker,
            n,
            8.0,
            minute=0,
            previous_close_price=8.0 * previous_level / level,
            **_VALID_DAY_RANGE,
        )
        for n, (previous_level, level) in enumerate(level_pairs, 1)
    ]


register_case(
    "trade_backtest",
    [("ROUND", day(22), day(25), 10.0), ("HELD", day(23), None, 16.0)],
    stock=make_level_series("ROUND", 0.5, 0.25, 1.0, 2.0, 2.5) * 2
    + make_level_series("HELD", 1.25, 0.5, 0.125, 2.0)
    + make_level_series("LAST", 1.0, 0.5)
    + make_level_series("FLAT", 1.0, 1.0),
)


def make_raw_quotes(*quotes):
    """Assign quotes sequential arrival numbers and the first day's hour key, then return them in reverse order."""
    return [
        {**record, "arrival_seq": n, "hour_key": hour(1)}
        for n, record in enumerate(quotes, 1)
    ][::-1]


_RAW_QUOTE_ROWS = make_raw_quotes(
    quote("A", NAN, name=None),
    quote("A", 2.0),
    quote("A", 2.0),
    quote("B", name=" ", market_cap="n/a"),
    quote("B", INF, market_cap="", volume=None),
    quote(None, market_cap=None, last_trade_time="2024-02-30T10:00:00.0"),
)
register_case(
    "rejected_quotes",
    [
        (1, "A", hour(1), "name,price", True),
        (6, None, hour(1), "market_cap,ticker", False),
    ],
    raw_quotes=_RAW_QUOTE_ROWS,
)
register_case(
    "cleansing_funnel", [(hour(1), 6, 5, 3, 2, 1, 1)], raw_quotes=_RAW_QUOTE_ROWS
)
register_case(
    "conflicting_quotes",
    [
        ("A", hour(1), 3, 2, NAN, 2.0, 2.0, 2.0),
        ("B", hour(1), 2, 2, 20.5, INF, 20.5, 20.5),
    ],
    raw_quotes=_RAW_QUOTE_ROWS,
)
register_case(
    "conversion_failures",
    [
        (hour(1), "market_cap", 1, 3, 2, "n/a"),
        (hour(1), "previous_close_price_time", 0, 6, 0, None),
        (hour(1), "last_trade_time", 0, 5, 1, "2024-02-30T10:00:00.0"),
    ],
    raw_quotes=_RAW_QUOTE_ROWS,
)
_MISSING_VALUE_COUNTS = {
    "name": (1, 1, 0),
    "market_cap": (1, 1, 0),
    "volume": (1, 0, 1),
    "price": (1, 0, 0),
    "ticker": (1, 0, 0),
}
register_case(
    "field_completeness",
    [
        (hour(1), name, 6, *_MISSING_VALUE_COUNTS.get(name, (0, 0, 0)), False)
        for name in quote()
    ],
    raw_quotes=_RAW_QUOTE_ROWS,
)
register_case(
    "frequent_tickers",
    [("HOT", 3, 250)],
    raw_quotes=make_raw_quotes(
        *(
            quote(ticker)
            for ticker in ["HOT"] * 3 + [None] * 9 + [f"T{n}" for n in range(247)]
        )
    ),
)
_RESPONSE_TIME = datetime(2024, 1, 2, 9)
register_case(
    "symbol_coverage",
    [("AAA", 2, 1, _RESPONSE_TIME), ("GONE", 1, 1, None)],
    api_responses=[
        make_response(
            1,
            0,
            body(quote("aaa ")),
            symbols="AAA, aaa,,gone",
            received_at=_RESPONSE_TIME,
        )
    ]
    * 2
    + [
        make_response(1, 1, body(quote("GONE"))),
        make_response(1, 2, body(quote("AAA")), 203),
    ],
)
_INVALID_FIELDS = {
    "day_low": 3.0,
    "day_high": 1.0,
    "day_avg": 2.0,
    "volume": -1,
    "price_percentage": 0.0,
}
register_case(
    "quote_sanity_checks",
    [
        (hour(1), rule, 2, 1)
        for rule in ("price_not_positive", "range_inverted", "negative_volume")
    ]
    + [(hour(2), rule, 1, 1) for rule in ("price_outside_range", "trade_after_load")]
    + [(hour(2), rule, 1, 1) for rule in ("day_avg_wrong", "price_percentage_wrong")],
    stock=[row("A", 1, 0.0, **_INVALID_FIELDS)] * 2
    + [
        row(
            "A",
            2,
            101.0,
            minute=0,
            is_extended_hours_price=False,
            insertion_date=_LATE,
            **_VALID_DAY_RANGE,
        ),
        row("B", 2, -INF),
    ],
)
_CLOSING_PRICES = [10.0] * 20 + [30.0] + [10.0] * 5
register_case(
    "moving_average_signals",
    [
        ("A", day(n), 10.0, 10.0 if n >= 5 else None, 10.0 if n == 20 else None, None)
        for n in range(1, 21)
    ]
    + [
        ("A", day(21), 30.0, 14.0, 11.0, "buy"),
        ("A", day(26), 10.0, 10.0, 11.0, "sell"),
    ]
    + [("A", day(n), 10.0, 14.0, 11.0, None) for n in range(22, 26)],
    stock=make_daily_series("A", "price", _CLOSING_PRICES) + [evening("A", 26, 99.0)],
)
_MARKET_ROWS = [
    row(
        "A",
        1,
        2.0,
        currency="USD",
        exchange_short="X",
        market_cap=300,
        volume=5,
        day_change=10.0,
    ),
    row("B", 1, 3.0, currency="USD", market_cap=100, volume=-1, day_change=50.0),
    row("B", 1, 9.0, at=9, currency="USD", market_cap=7, volume=1, day_change=1.0),
    row(
        "A", 2, 4.0, currency="USD", exchange_short="X", market_cap=1, day_change=-50.0
    ),
    row("C", 1, 1.0, market_cap=5, day_change=1.0),
]
register_case(
    "exchange_rollup",
    [
        (day(1), "USD", "exchange", "X", 1, 300, 10.0),
        (day(1), "USD", "exchange", None, 1, 100, 0.0),
        (day(1), "USD", "currency", None, 2, 400, 10.0),
        (day(2), "USD", "exchange", "X", 1, 1, 0.0),
        (day(2), "USD", "currency", None, 1, 1, 0.0),
    ],
    stock=_MARKET_ROWS * 2,
)
register_case(
    "cap_weighted_index",
    [("USD", day(1), 2, 20.0, 120.0), ("USD", day(2), 1, -50.0, 60.0)],
    stock=_MARKET_ROWS * 2,
)
register_case(
    "alert_outcomes",
    [
        (hour(1), "sell", "A", 80.0, hour(3), 20.0, -0.75, True),
        (hour(1), "buy", "C", 0.5, None, None, None, None),
    ],
    stock=[
        row("A", 1, 80.0),
        row("B", 1, 80.0),
        row("C", 1, 0.5),
        row("A", 1, 9.0, at=12),
        row("A", 3, 20.0),
    ],
)
register_case(
    "threshold_sweep",
    [
        ("sell", 10.0, 2, 2, 3),
        ("sell", 20.0, 2, 1, 2),
        ("buy", 2.0, 1, 1, 1),
        ("buy", 5.0, 1, 1, 1),
    ]
    + [("sell", high, 0, 0, 0) for high in (50.0, 100.0, 200.0, 500.0, 1000.0)]
    + [("buy", low, 0, 0, 0) for low in (0.1, 0.5, 1.0)],
    stock=make_daily_series("A", "price", [50.0, 21.0, NAN]) * 2
    + make_daily_series("B", "price", [20.0, 1.0]),
)
register_case(
    "watchlist_latest_quotes",
    [(1, " a", "A", hour(2), None, 2.0, "USD"), (2, "b", None, None, None, None, None)],
    watchlist=[{"ord": 1, "symbol": " a"}, {"ord": 2, "symbol": "b"}],
    stock=make_daily_series("A", "price", [1.0, 2.0, -3.0], currency="USD")
    + [row("b", 1, 1.0)],
)


@pytest.fixture(scope="module")
def results(spark_session, tmp_path_factory):
    """Run the cases concurrently, since a single small query leaves most cores idle."""

    def run_case(name, case_dir):
        with scratch_scope(spark_session):
            return find_queries()[name](
                spark_session, write_tables(case_dir, CASES[name][0])
            ).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(results, name):
    actual = results[name].result()
    expected = [
        dict(zip(actual.column_names, expected_row, strict=True))
        for expected_row in CASES[name][1]
    ]
    assert_same_rows(actual, actual.from_pylist(expected, actual.schema))


def test_daily_schedule_includes_weekends(spark):
    stock_df = make_dataframe(spark, [row("A", 5, at=0)], STOCK)
    missed_df = missed_snapshots(
        stock_df, datetime(2024, 1, 7, 9), planned_hours=[0], planned_days=range(7)
    )
    assert values(missed_df, "hour_key") == [hour(6, 0), hour(7, 0)]
