"""Small input tables covering the edge cases of valid input. All rows are synthetic."""

import math
import random
from datetime import timedelta
from pathlib import Path

from fareband.schemas import CATEGORY_COLUMNS, RAW_OFFER
from tests.support import offer, utc, write_tables

HEADER = ",".join(RAW_OFFER.names)

# Includes pairs that differ only in case, whitespace or Unicode normalisation, or sort differently in UTF-8 and UTF-16.
EDGE_CASE_STRINGS = [
    "a",
    "B",
    "a ",
    " a",
    "",
    "é",
    "é",
    "～",
    "\U0001f686",
    'say "hi", \\',
    "two\nlines",
    "#",
]
EDGE_CASE_NUMBERS = [None, 0.0, -1.0, math.nan, math.inf, -math.inf]
EDGE_CASE_CUTS = {
    "price": {1: 11.8, 2: 11.8001, 4: 30.0, 5: 20.0},
    "duration": {1: 1.0, 2: 1.0, 3: 3.0},
}


def csv_line(**overrides: str) -> str:
    fields = {
        "id": "1",
        "company": "northline",
        "origin": "Alder",
        "destination": "Birch",
        "departure": "2024-03-01 08:00:00",
        "arrival": "2024-03-01 10:00:00",
        "duration": "2.0",
        "vehicle_type": "Express",
        "vehicle_class": "Standard",
        "price": "20.5",
        "fare": "Flexible",
        "seats": "3",
        "meta": "{}",
        "insert_date": "2024-02-01 00:00:00",
    }
    return ",".join((fields | overrides).values())


# Deliberately malformed lines, mapped to their expected rejection reasons.
BAD_LINES = {
    csv_line() + ",": "shape",
    csv_line().rpartition(",")[0]: "shape",
    csv_line() + csv_line(): "shape",
    " ": "shape",
    csv_line(origin='"unclosed'): "shape",
    csv_line(origin='in"side'): "shape",
    csv_line(origin='"closed"early'): "shape",
    csv_line(origin=' "blank first"'): "shape",
    csv_line(id="9223372036854775808"): "id",
    csv_line(id="+1"): "id",
    csv_line(id="1.0"): "id",
    csv_line(id="١"): "id",
    csv_line(id=" 1", price="free"): "id",
    HEADER.upper(): "id",
    csv_line(departure="2023-02-29 08:00:00"): "departure",
    csv_line(departure="01/03/2024 08:00:00"): "departure",
    csv_line(arrival="2024-03-01 24:00:00"): "arrival",
    csv_line(arrival="2024-03-01 10:00:60"): "arrival",
    csv_line(duration="2."): "duration",
    csv_line(duration="NaN"): "duration",
    csv_line(price='"20,5"'): "price",
    csv_line(price="2e1"): "price",
    csv_line(price=".5"): "price",
    csv_line(seats="2147483648"): "seats",
    csv_line(insert_date="2024-02-01"): "insert_date",
    csv_line(insert_date="2024-02-01 00:00:00 "): "insert_date",
}

GOOD_LINES = [
    csv_line(),
    csv_line(),
    "," * 13,
    csv_line(id='"007"', price='"-3"', seats="-2147483648", company='""'),
    csv_line(
        id="-9223372036854775808",
        origin=" padded ",
        destination='"a ""b"", c"',
        meta='""""',
    ),
    csv_line(meta='"' + 'x""\\,' * 20_000 + '"', departure="2024-02-29 23:59:59"),
    csv_line(price="0", arrival="2024-03-31 02:30:00"),
    csv_line(fare="flexible", origin="\U0001f686"),
]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    offers = [_random_offer(rng, offer_id) for offer_id in range(-20, 880)]
    # Add skew: duplicates of a single offer make up a third of the table.
    skewed_offers = (
        offers
        + rng.sample(offers, 30)
        + [offer(1_000, price=11.8, duration=0.75)] * 460
    )
    feed = [
        _random_offer(rng, rng.choice([rng.randrange(800, 1_100), 1_000]))
        | {"feed_seq": n}
        for n in range(400)
    ]
    log_entries = [_random_log_entry(rng, log_id) for log_id in range(900)]
    tables = {
        "ticket_offers": skewed_offers,
        "offer_feed": feed + rng.sample(feed, 40),
        "offer_csv_lines": _csv_lines(),
        "coded_offers": [_random_coded_offer(rng, 3 * i - 50) for i in range(900)],
        "prediction_log": log_entries + rng.sample(log_entries, 90),
        "code_book": [
            {"column_name": column, "category": category, "code": code}
            for column in CATEGORY_COLUMNS[:3]
            for category, code in zip(EDGE_CASE_STRINGS, [0, 1, 1, 3, 4, 2, 7, 5, 5])
        ],
        "band_cuts": [
            {"column_name": column, "cut_no": cut_no, "cut": cut}
            for column, cuts in EDGE_CASE_CUTS.items()
            for cut_no, cut in cuts.items()
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(data_dir, **tables)


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return default if rng.random() < 0.9 else rng.choice(edge_cases)


def _random_timestamp(rng: random.Random):
    near_midnight = utc(2024, rng.choice([1, 2, 3, 5]), 1) + timedelta(
        microseconds=rng.choice([-1, 0, 1])
    )
    return _maybe_edge_case(
        rng, near_midnight, [None, utc(1969, 12, 31, 23, 59, 59, 500_000)]
    )


def _random_offer(rng: random.Random, offer_id: int) -> dict:
    categories = {
        column: _maybe_edge_case(
            rng, rng.choice(EDGE_CASE_STRINGS), [None, "a", "x" * 300]
        )
        for column in CATEGORY_COLUMNS
    }
    return offer(
        offer_id,
        **categories,
        company=rng.choice(["northline", "", None]),
        departure=_random_timestamp(rng),
        duration=_maybe_edge_case(rng, rng.randrange(1, 20) / 4, EDGE_CASE_NUMBERS),
        price=_maybe_edge_case(
            rng,
            rng.choice([11.8, 11.8001, 11.80005, rng.randrange(1, 150) / 3]),
            EDGE_CASE_NUMBERS,
        ),
        fare=_maybe_edge_case(
            rng, "Flexible", [None, "", "flexible", "Flexible ", "Saver"]
        ),
        meta=rng.choice(
            [None, "\r\n", "\r", "\\", '"', '\\"', "\t", "null", *EDGE_CASE_STRINGS]
        ),
        insert_date=_random_timestamp(rng),
    )


def _random_coded_offer(rng: random.Random, row_id: int) -> dict:
    origin_id = rng.choice([0, 0, 1, 3, 4, 9])
    return {
        "row_id": row_id,
        "origin_id": origin_id,
        "destination_id": rng.choice([-1, 0, 1, 2, 5]),
        "vehicle_type_id": rng.choice([0, 1]),
        "vehicle_class_id": 0,
        "duration_buckets": rng.choice([0, 2, 3]),
        "label": _maybe_edge_case(
            rng, {0: 1, 1: 10, 3: 14}.get(origin_id, 3), [0, 1, 10]
        ),
    }


def _random_log_entry(rng: random.Random, log_id: int) -> dict:
    probs = [round(rng.random() ** 8, 2) for _ in range(15)]
    invalid_probs = [
        None,
        [],
        probs[:3],
        probs + [0.0],
        *(probs[1:] + [p] for p in (None, math.nan, 1.5, -0.1)),
    ]
    return {
        "log_id": log_id,
        "case_id": rng.choice([0, rng.randrange(90), rng.randrange(90)]),
        "model_name": _maybe_edge_case(
            rng, rng.choice(EDGE_CASE_STRINGS[:3]), EDGE_CASE_STRINGS
        ),
        "origin": _maybe_edge_case(rng, rng.choice(EDGE_CASE_STRINGS[5:10]), [None]),
        "destination": _maybe_edge_case(rng, rng.choice(EDGE_CASE_STRINGS[:4]), [None]),
        "label": _maybe_edge_case(rng, rng.randrange(4), [None, -1, 14, 15]),
        "prediction": _maybe_edge_case(rng, rng.randrange(4), [None, 9]),
        "probability": _maybe_edge_case(rng, probs, invalid_probs),
        "scored_at": _random_timestamp(rng),
    }


def _csv_lines() -> list[dict]:
    files = {
        "header_only.csv": [HEADER],
        "tidy.csv": [
            HEADER,
            csv_line(seats="", price="7"),
            csv_line(id="2147483648", seats="", price="8"),
        ],
        "good.csv": [HEADER, *GOOD_LINES, "", HEADER],
        "mixed.csv": [HEADER, *BAD_LINES, *BAD_LINES, csv_line()],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_text": text}
        for line_id, (name, line_no, text) in enumerate(lines)
    ]
