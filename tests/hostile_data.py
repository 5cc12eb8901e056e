"""Small test tables combining edge cases and data quality issues. All values are synthetic."""

import datetime as dt
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import at
from tickflow import schemas

SYMBOLS = [
    "ZUMAQ",
    "zumaq",
    "ZUMAQ ",
    "0482",
    "482",
    "A/B",
    "X=1",
    "Ö😀",
    "Ö\uffff",
    "%41",
    "*",
    "",
]
SESSIONS = (
    "03-13T23:50 03-17T13:30 03-18T13:20 03-19T08:00 03-20T08:00 03-25T08:00".split()
)
CHANGES = [
    "1.5%",
    "-0.25%",
    "+2%",
    "0%",
    "-0.0%",
    "7.125%",
    "1%\n",
    "1.%",
    "n/a",
    "",
    None,
]
EPOCH = at("2025-03-01T00:00")


def _generate_random_walk(
    rng: random.Random,
    symbol: str,
    price: int,
    trends: list[int],
    ticks_per_window: int,
):
    """Yield (price in units, volume, time) ticks for one symbol across all sessions."""
    for session in SESSIONS:
        volume = 0
        for step in range(len(trends) // len(SESSIONS) * ticks_per_window):
            window = (
                SESSIONS.index(session) * len(trends) // len(SESSIONS)
                + step // ticks_per_window
            )
            time = at(f"2025-{session}") + dt.timedelta(
                seconds=step * 300 / ticks_per_window
            )
            if rng.random() < 0.5:
                time += dt.timedelta(microseconds=rng.randrange(1000))
            is_stale = window % 7 == 3
            if not is_stale:
                direction = (
                    trends[window] if len(symbol) > 3 else rng.choice([-1, 0, 1])
                )
                price = max(1, price + direction * rng.randrange(1 + price // 300))
                volume += rng.randrange(1000)
            outlier_factor = (
                1 if is_stale else rng.choices([1, 1.03, 0.9, 10], [94, 2, 2, 2])[0]
            )
            reported_volume = (
                volume
                if is_stale
                else rng.choices([volume, None, 0, -5], [91, 3, 3, 3])[0]
            )
            if rng.random() < 0.95:
                yield max(1, int(price * outlier_factor)), reported_volume, time


def raw_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    trends = [rng.choice([-1, 1]) for _ in range(6 * len(SESSIONS))]
    start_prices = [300_000, 40, 10_000, 4_900_000_000, 1_005]
    ticks = [
        (symbol, *tick)
        for i, symbol in enumerate(SYMBOLS)
        for tick in _generate_random_walk(
            rng,
            symbol,
            start_prices[i % len(start_prices)],
            trends,
            12 if i == 0 else 3,
        )
    ]
    ticks += [
        (symbol, price, volume, None)
        for symbol, price, volume, _ in rng.sample(ticks, 30)
    ]
    ticks += [
        (symbol, price + 7, 1, time) for symbol, price, _, time in rng.sample(ticks, 60)
    ]
    ticks += [
        (symbol, -rng.randrange(3) * p, v, t)
        for symbol, p, v, t in rng.sample(ticks, 12)
    ]
    ticks += [
        ("ONE", 10_050, None, at("2025-03-20T23:59:59.999999")),
        ("LOST", 5, 5, None),
    ]
    ticks += [("ZERO", 20_000 + i, (-1) ** i, at("2025-03-17T10:00")) for i in range(4)]
    ticks = [(*row, rng.choice(CHANGES)) for row in ticks]
    # Add heavy skew: duplicates of a single tick make up a third of the table.
    ticks += rng.sample(ticks, 80) + [ticks[170]] * (len(ticks) // 2)

    rows = []
    for symbol, price_units, volume, time, change in ticks:
        delay = rng.choices([20, 600, 700, 90_000, 500_000, -100], [80, 4, 4, 4, 4, 4])[
            0
        ]
        load_id = (
            int(((time or at("2025-03-18T13:30")) - EPOCH).total_seconds() + delay)
            // 30
            + 1
        )
        date = rng.choices(
            [time and time.date(), None, dt.date(2025, 1, 1)], [96, 2, 2]
        )[0]
        loaded_at = EPOCH + dt.timedelta(seconds=30 * load_id)
        price = Decimal(price_units).scaleb(-4)
        rows.append((symbol, price, volume, change, time, date, load_id, loaded_at))
    rng.shuffle(rows)
    return rows


def _to_json_message(row: tuple, time_shift: dt.timedelta) -> str:
    symbol, price, volume, change, time, *_ = row
    timestamp = time and (time + time_shift).replace(tzinfo=None).isoformat()
    fields = {
        "symbol": symbol,
        "price": float(price),
        "volume": volume,
        "change_percent": change,
    }
    return json.dumps(fields | {"timestamp": timestamp})


def _maybe_corrupt_json(
    rng: random.Random, text: str, values: list[str], keys: list[str]
) -> str | None:
    """Randomly return an invalid payload, replace a value, rename a key or leave the JSON as is."""
    draw = rng.random()
    if draw < 0.03:
        return rng.choice(
            [None, "", "[]", "7", "null", text[: len(text) // 2], text + " x"]
        )
    if draw < 0.25:
        key = rng.choice(keys)
        renamed = text.replace(f'"{key}":', '"other":')
        return renamed.replace('"other":', f'"{key}": {rng.choice(values)}, "other":')
    if draw < 0.3:
        return text.replace(f'"{rng.choice(keys)}":', '"Renamed":')
    return text


def tables(seed: int) -> dict[str, tuple]:
    rng = random.Random(seed)
    raw = raw_rows(seed)
    sample = rng.sample(raw, 900)
    values = [
        "null",
        "true",
        "0",
        "-3",
        "12",
        "1.5",
        "0.00005",
        "0.00004",
        '"12"',
        '"1.25"',
        '""',
    ]
    values += [
        '"1,2"',
        "NaN",
        "[1]",
        '{"a": 1}',
        "99999999999999999999",
        '"2025-02-30T10:00:00"',
    ]
    values += [
        '"2025-04-02T23:30:00-05:00"',
        '"2025-04-02T10:00:00.1234567Z"',
        '"2025-04-02"',
    ]
    fields = schemas.TICK.names
    messages = [
        (
            i % 2,
            i,
            at("2025-04-02T13:35") + dt.timedelta(minutes=3 * (i - 400)),
            _maybe_corrupt_json(
                rng,
                _to_json_message(row, dt.timedelta(rng.choice([0, 14]))),
                values,
                fields,
            ),
        )
        for i, row in enumerate(sample)
    ]
    keys = ["05. price", "06. volume", "10. change percent"]
    responses = [
        (
            row[0],
            row[-1],
            _maybe_corrupt_json(
                rng,
                json.dumps(
                    {
                        "Global Quote": dict(
                            zip(keys, (str(row[1]), str(row[2]), row[3]))
                        )
                    }
                ),
                [
                    "null",
                    '"n/a"',
                    '""',
                    "12",
                    '"12"',
                    '"1.5"',
                    '"1,200"',
                    '"-4"',
                    '"0.00005"',
                ],
                [*keys, "Global Quote"],
            ),
        )
        for row in sample
    ]
    venue_ticks = [
        (
            rng.choices([row[0], None, "NEW"], [90, 5, 5])[0],
            rng.choices([row[1], None], [95, 5])[0],
            *row[2:4],
            row[4]
            and row[4] + dt.timedelta(seconds=rng.choice([0, 0, 40, -40, 90_000])),
            rng.choice(["QXA", "qxa", None]),
            rng.choice([None, {"bid": row[1], "ask": None}]),
        )
        for row in sample
        if row[4] is None or row[4].day > 16
    ]
    text_ticks = [
        (
            rng.choice(["A", " b ", "A", "\tA", "", None]),
            rng.choice(
                [
                    "1.5",
                    " +2 ",
                    "0.00005",
                    "0.00004",
                    "1.",
                    ".5",
                    "1e2",
                    "NaN",
                    "9" * 15,
                ]
            ),
            rng.choice(["1", "-2", " ", None, "1.0", "9" * 19]),
            rng.choice([" 1% ", "", None]),
            rng.choice(
                ["2025-03-14", "2025-03-14 10:00:00", "2025-03-14T10:00:00.123456"] * 2
            )
            + rng.choice(["", "", "", "7", "Z"]),
        )
        for _ in range(600)
    ]
    reviews = [
        (i, row[0], row[4], rng.choice([True, False, None]))
        for i, row in enumerate(sample)
    ]
    watchlist = [
        (symbol, rng.choice([None, dt.date(2025, 3, 18), dt.date(2026, 1, 1)]), None)
        for symbol in [*SYMBOLS[2:], *SYMBOLS[4:], "ONE", "LOST", "UNSEEN", "UNSEEN2"]
    ]
    resumed = [(i // 300, *message[1:]) for i, message in enumerate(messages)]
    resumed = [
        message for message in resumed for _ in range(rng.choice([0, 1, 1, 2, 2, 3]))
    ]
    return {
        "stock_prices": (schemas.RAW, raw),
        "tick_messages": (schemas.MESSAGE, messages),
        "resumed_messages": (schemas.MESSAGE, resumed),
        "quote_responses": (schemas.QUOTE_RESPONSE, responses),
        "venue_ticks": (schemas.VENUE_TICK, venue_ticks),
        "text_ticks": (schemas.TEXT_TICK, text_ticks),
        "tick_reviews": (schemas.TICK_REVIEW, reviews),
        "watchlist": (schemas.WATCHLIST, watchlist),
    }


def write_tables(output_dir: Path, seed: int = 0, empty: bool = False) -> str:
    for name, (schema, rows) in tables(seed).items():
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
