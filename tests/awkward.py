"""Small input tables of edge cases. All data, including the invalid values, is synthetic."""

from datetime import datetime, time, timedelta
from random import Random

from tests.support import NAN, day

STOCK_CODES = ["A1", "a1", "A1 ", "", "007", "é", "\U0001f381", "Ａ"]
TEXTS = ["mug", "", "NULL", "unknown", None, ' a, "b"\\\r\n']
COUNTRIES = ["North", "north", "North ", "", None]
MODELS = ["planner", "Planner", "legacy", "pilot", "a.b `c`"]
INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "soon",
    "2023-02-30",
    "2023-03-01 24:30",
    "13/1/2023 8:00",
]


def make_edge_case_tables():
    rng = Random(7)
    lines = _make_invoice_lines(rng)
    store_days = _make_store_days(rng)
    return {
        "invoice_lines": lines,
        "line_feed": _make_line_feed(rng, lines),
        "store_days": store_days,
        "store_day_updates": _make_store_day_updates(rng),
        "scored_pairs": _make_scored_pairs(rng),
        "issued_forecasts": _make_issued_forecasts(rng),
    }


def _make_invoice_line(rng, stock_code, timestamp):
    return (
        rng.choice([None, "C9", "c9", " C9", *map(str, range(20))]),
        stock_code,
        rng.choice(TEXTS),
        rng.choice([None, 0, -3, 5000, *range(1, 30)]),
        timestamp,
        rng.choice([None, NAN, 0.0, -0.0, -1.0, 0.001, *[n / 4 for n in range(1, 40)]]),
        rng.choice([None, "unknown", "12", "13"]),
        rng.choice(COUNTRIES),
    )


def _add_duplicates(rng, rows):
    """Duplicate a sample of rows, and add skew by repeating one until it is a third of the table."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    rows += [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_invoice_lines(rng):
    # 02:30 on 12 March 2023 does not exist in the session's time zone (DST gap).
    lines = [
        ("1", "A1", "mug", 2, datetime(2023, 3, 12, 2, 30), 1.5, "12", "North"),
        (None,) * 8,
    ]
    for missing_price in (None, NAN):
        lines.append(
            ("2", "once", None, None, datetime(2023, 1, 5), missing_price, None, None)
        )
    lines.append(
        ("3", None, "no product that day", 4, datetime(2024, 2, 29), 1.0, "12", "North")
    )
    lines.append(
        ("4", "A1", "bulk order", 200_000, datetime(2023, 1, 9), 0.5, "13", "North")
    )
    for offset in range(230):
        for rank, stock_code in enumerate([*STOCK_CODES, None]):
            for _ in range(
                rng.randrange(1, 4) if rng.random() < 1 / (1 + rank / 3) else 0
            ):
                time_of_day = rng.choice(
                    [time(0), time(12, 30), time(23, 59, 59, 999_999)]
                )
                ts = (
                    datetime.combine(day(offset), time_of_day)
                    if rng.random() > 0.02
                    else None
                )
                lines.append(_make_invoice_line(rng, stock_code, ts))
    return _add_duplicates(rng, lines)


def _make_line_feed(rng, lines):
    resent = [
        line
        for line in lines
        if line[4] and not line[4].second and line[6] != "unknown"
    ]
    timestamps = [
        datetime.combine(day(rng.randrange(200, 250)), time(8, 5)) for _ in range(80)
    ]
    feed = []
    for line in (
        resent[:30]
        + [_make_invoice_line(rng, rng.choice(STOCK_CODES), ts) for ts in timestamps]
        * 2
    ):
        ts, customer_id = line[4], line[6]
        month_first = f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute:02}"
        timestamp_strings = [str(ts), ts.isoformat(), f" {ts} ", month_first] * 4
        raw_fields = (
            rng.choice(timestamp_strings + INVALID_TIMESTAMPS),
            line[5],
            (
                float(customer_id)
                if customer_id in ("12", "13")
                else rng.choice([None, NAN, 1.2e10])
            ),
        )
        received_at = ts + timedelta(hours=24, seconds=rng.choice([-1, 0, 1]))
        feed.append(
            (rng.choice([1, 2, 7]), received_at, *line[:4], *raw_fields, line[7])
        )
    for placeholder in ("0001-01-01", "1582-10-10", "9999-12-31"):
        feed.append(
            (2, timestamps[0], "5", "A1", "mug", 1, placeholder, 1.0, 12.0, "North")
        )
    return _add_duplicates(rng, feed)


def _make_store_days(rng):
    def random_sales(offset):
        return (
            None
            if 100 <= offset < 170 or rng.random() < 0.03
            else rng.randrange(-2, 40)
        )

    series = {
        (1, 2**53 + 1): {
            offset: random_sales(offset) for offset in range(600) if offset % 50
        },
        (1, 2): dict.fromkeys(range(366), 7),
        (2, 2): dict.fromkeys(range(365), 0),
        (2, 3): dict.fromkeys(range(590, 600)),
        (3, 1): {595: 9},
        (3, 2): {0: None, 1: None, 2: 1000, **dict.fromkeys(range(400, 420), 1)},
    }
    rows = [
        (
            *key,
            day(offset),
            sales,
            rng.choice([None, NAN, *[2.0, 2.5] * 8]),
            rng.choice([None, -1, 2, 1, *[0] * 8]),
            rng.choice([None, 2, 0, 0]),
            rng.choice(COUNTRIES),
        )
        for key, values in series.items()
        for offset, sales in values.items()
    ]
    return _add_duplicates(rng, rows)


def _make_store_day_updates(rng):
    rows = [
        (batch_id, *key, day(offset), rng.choice([None, 0, 3, 11, 25]))
        for batch_id in (1, 2, 10)
        for key in [(1, 2**53 + 1), (2, 3), (3, 1), (9, batch_id)]
        for offset in rng.sample([0, 50, 120, *range(594, 606)], 5)
    ]
    return _add_duplicates(rng, [*rows, (2, 1, 2, day(366), None)])


def _make_scored_pairs(rng):
    values = [None, NAN, 0.0, 0.0, -2.0, 1.0, 2.5, 7.0, 30.25]
    rows = [
        (model, *key, fold, day(offset), rng.choice(values), rng.choice(values))
        for model in MODELS
        for key in [(1, 2**53 + 1), (2, 2), (3, 1), (8, 8)]
        for fold in range(2)
        for offset in range(300 + 3 * fold, 306 + 3 * fold)
    ]
    rows += [(model, 5, 5, 0, day(1), 4.0, 3.0) for model in ("tied_b", "tied_a")]
    return [
        *rows,
        ("silent", 6, 6, 0, day(9), 1.0, None),
        ("exact", 2, 2, 0, day(30), 0.0, 0.0),
    ]


def _make_issued_forecasts(rng):
    values = [None, NAN, -1.0, 5.0, 9.0, 20.5, 38.0]
    rows = [
        (
            model,
            *key,
            day(issue_day),
            day(issue_day + horizon),
            *rng.choices(values, k=3),
        )
        for model in MODELS
        for key in [(1, 2**53 + 1), (2, 3), (3, 1), (8, 8)]
        for issue_day in (588, 592, 596)
        for horizon in range(1, 8)
        if rng.random() < 0.8
    ]
    return _add_duplicates(rng, rows)
