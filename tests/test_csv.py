"""Tests for CSV ingestion and export using real files."""

import csv
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fareband.plans.csv_exchange import (
    INGESTED,
    export_offers_csv,
    ingest_offer_csv,
    quarantine_offer_csv,
    read_records,
)
from fareband.plans.preparation import (
    RECORD_COUNTS,
    SAMPLE,
    clean_and_sample_offers,
    raw_csv_to_clean_sample,
)
from fareband.schemas import OFFER_COLUMNS, RAW_OFFER
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import create_dataframe
from tests.awkward_tables import BAD_LINES, GOOD_LINES, HEADER, csv_line
from tests.support import (
    assert_same_rows,
    offer,
    rows_of,
    session_settings,
    utc,
    write_tables,
)

TEXT_COLUMNS = [
    field.name for field in RAW_OFFER if field.dataType.typeName() == "string"
]


@pytest.fixture(params=["\n", "\r\n"])
def files(request, tmp_path) -> str:
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    text = request.param.join([HEADER, *BAD_LINES, "", HEADER, *GOOD_LINES, ""])
    (input_dir / "week 1+2.csv").write_bytes(text.encode("utf-8-sig"))
    return str(input_dir)


@pytest.fixture
def tiny_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        yield


def test_valid_lines_match_stdlib_csv_parser(spark, files, tmp_path):
    ingested_df = ingest_offer_csv(spark, files, tmp_path / "out", source="csv")
    records = csv.DictReader([HEADER, *GOOD_LINES])
    expected = [
        ("week 1+2.csv", *(record[name] or None for name in TEXT_COLUMNS))
        for record in records
    ]
    actual = map(tuple, ingested_df.select("file_name", *TEXT_COLUMNS).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)

    quarantined_df = (
        OutputDir(spark, tmp_path / "out")
        .read(INGESTED)
        .filter("status = 'quarantined'")
    )
    assert rows_of(quarantined_df.select("line_text", "reason")) == sorted(
        BAD_LINES.items()
    )


def test_invalid_lines_are_quarantined_with_reason(spark, files):
    quarantined_df = quarantine_offer_csv(spark, files, source="csv")
    assert rows_of(quarantined_df.select("line_text", "reason")) == sorted(
        BAD_LINES.items()
    )


@pytest.mark.usefixtures("tiny_splits")
def test_quarantine_preserves_line_numbers_across_input_splits(spark, tmp_path):
    lines = [
        HEADER,
        *(
            csv_line(price="free" if line_no % 7 == 0 else "5")
            for line_no in range(2, 61)
        ),
    ]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(lines))
    df = quarantine_offer_csv(spark, str(tmp_path), source="csv").select(
        "line_id", "file_name", "line_no"
    )
    offsets = {"a.csv": 0, "b.csv": 60}
    assert rows_of(df) == [
        (offset + n - 1, name, n)
        for name, offset in offsets.items()
        for n in range(7, 61, 7)
    ]


def test_clean_and_sample_quarantines_and_counts_invalid_records(
    spark, tmp_path, caplog
):
    path = tmp_path / "raw data.csv"
    bad_line = csv_line(price="free")
    path.write_text(
        "\n".join(
            [
                HEADER,
                csv_line(departure="2024-02-01T00:00:00.25Z", price="2.05E1"),
                bad_line,
            ]
        )
    )
    sample_df = clean_and_sample_offers(
        spark, str(path), tmp_path / "out", source="csv", share=1.0
    )
    assert rows_of(sample_df.select("price", "departure")) == [
        (20.5, utc(2024, 2, 1, 0, 0, 0, 250_000))
    ]
    bad_df = (
        OutputDir(spark, tmp_path / "out")
        .read(INGESTED)
        .filter("status = 'quarantined'")
    )
    assert rows_of(bad_df.select("file_name", "line_no", "line_text", "reason")) == [
        (path.name, 3, bad_line, "price")
    ]
    assert "1 records ingested, 1 quarantined" in caplog.text


@pytest.mark.usefixtures("tiny_splits")
@pytest.mark.parametrize("tables", ["small", "large"])
def test_only_valid_records_span_multiple_lines(spark, request, tmp_path, tables):
    if tables == "large":
        request.getfixturevalue("nothing_is_small")
    # Synthetic (text, is_valid) pairs, including deliberately malformed and ambiguous records.
    ambiguous_quote = '",'
    records = [
        (csv_line(origin='"two\r\nlines"', meta=f'"\n\n{HEADER}\n""quoted""\n"'), True),
        (csv_line(origin='"never closed'), False),
        *[(csv_line(), True)] * 3,
        (csv_line(meta='"a\nb"'), True),
        *((line, False) for line in csv_line(price="free", meta='"a\nb"').split("\n")),
        ("," * 12 + f'"\n{ambiguous_quote}', True),
        ('"' + "," * 13, False),
        ("," * 12 + '"open at the end', False),
    ]
    (tmp_path / "one.csv").write_text(
        "\r\n".join([HEADER, *(text for text, _ in records)]), newline=""
    )
    (tmp_path / "other.csv").write_text(ambiguous_quote)
    parsed_df = read_records(spark, str(tmp_path), "multiline_csv", "collector")
    actual = rows_of(parsed_df.select("line_id", "line_text", F.isnull("reason")))
    assert [row[1:] for row in actual] == [*records, (ambiguous_quote, False)]


def test_export_and_ingest_round_trip(spark, awkward_dir, tmp_path):
    exported_df = export_offers_csv(spark, awkward_dir, tmp_path)
    ingested_df = ingest_offer_csv(
        spark, f"{tmp_path}/offers_csv", source="multiline_csv", spellings="any"
    )
    assert_same_rows(ingested_df.drop("file_name"), exported_df)


def test_record_counts_reconcile_per_source(spark, tmp_path):
    sources = {
        "north": [
            csv_line(price="free"),
            csv_line(fare="Promo"),
            "",
            HEADER,
            csv_line(price="NaN", meta='"a\nb"'),
        ],
        "south/2024": [csv_line()] * 2_000,
    }
    for source_dir, lines in sources.items():
        (tmp_path / "in" / source_dir).mkdir(parents=True)
        (tmp_path / "in" / source_dir / "offers.csv").write_text(
            "\n".join([HEADER, *lines])
        )
    records_df = raw_csv_to_clean_sample(spark, f"{tmp_path}/in", tmp_path)
    out = OutputDir(spark, tmp_path)

    north_df = records_df.filter("source = 'north'").select("outcome", "id")
    assert rows_of(north_df) == [("bad", None), ("clean", 1), ("dropped", 1)]
    counts = rows_of(out.read(RECORD_COUNTS))
    assert [row[:4] for row in counts] == [("north", 1, 1, 1), ("south", 0, 0, 2_000)]
    assert (
        counts[0][4] + counts[1][4]
        == out.read(SAMPLE).count()
        == pytest.approx(100, abs=40)
    )
    assert_same_rows(
        out.read(SAMPLE), records_df.filter("in_sample").select(*OFFER_COLUMNS)
    )


def test_raw_columns_resolve_by_name_and_unused_columns_are_optional(spark, tmp_path):
    header = "price,fare,remark,vehicle_class,vehicle_type,duration,arrival,departure,destination,origin"
    (tmp_path / "raw.csv").write_text(
        f"{header}\n7.5,Flexible,x,First,Express,2,,2024-03-01 08:00:00,Birch,Alder"
    )
    sample_df = clean_and_sample_offers(spark, str(tmp_path), source="csv", share=1.0)
    assert rows_of(sample_df) == [
        ("Alder", "Birch", utc(2024, 3, 1, 8), None, 2.0, "Express", "First", 7.5)
    ]


def test_rejects_raw_files_with_mismatched_headers(spark, tmp_path):
    headers = {
        "usual.csv": HEADER,
        "swapped.csv": HEADER.replace("origin,destination", "destination,origin"),
    }
    for name, header in headers.items():
        (tmp_path / name).write_text("\n".join([header, csv_line()]))
    with pytest.raises(ValueError, match="different headers"):
        clean_and_sample_offers(spark, str(tmp_path), source="csv")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Fuzz with random strings built from characters that CSV parsers often mishandle.
    rng = random.Random(5)
    chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "﻿",
        " ",
        "é",
        "\U0001f686",
        "a",
    ]
    texts = [
        None,
        "",
        *chars,
        *("".join(rng.choices(chars, k=rng.randrange(2, 6))) for _ in range(3_000)),
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    out = OutputDir(spark, tmp_path)
    out.write_csv(
        "texts", create_dataframe(spark, rows, "first string, number int, last string")
    )
    assert (
        sorted(map(tuple, out.read("texts").collect()), key=lambda row: row[1]) == rows
    )

    stdlib_values = {}
    for path in Path(out.require("texts").path).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            stdlib_values |= {
                int(record["number"]): record["last"]
                for record in csv.DictReader(csv_file)
            }
    assert stdlib_values == {index: text or "" for index, text in enumerate(texts)}


def test_csv_round_trip_preserves_numeric_and_timestamp_precision(spark, tmp_path):
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        2e23,
        math.inf,
        -math.inf,
        None,
    ]
    timestamps = [
        utc(1, 1, 1),
        utc(1582, 10, 10),
        utc(1969, 12, 31, 23, 59, 59, 1),
        utc(9999, 12, 31),
        None,
    ]
    rows = [
        (number, timestamp, -(2**63)) for number in numbers for timestamp in timestamps
    ]
    df = create_dataframe(spark, rows, "number double, time timestamp, whole long")
    out = OutputDir(spark, tmp_path)
    out.write_csv("numbers", df)
    assert rows_of(out.read("numbers")) == rows_of(df)
    assert_same_rows(out.read("numbers"), df)


def test_export_splits_large_records_across_task_sized_files(spark, tmp_path):
    tables = write_tables(
        tmp_path / "in",
        ticket_offers=[offer(id, meta=f"{id:09d}\n" * 10_000) for id in range(500)],
    )
    exported_df = export_offers_csv(spark, tables, tmp_path / "out")
    assert (
        max(
            file.stat().st_size
            for file in (tmp_path / "out" / "offers_csv").glob("*.csv")
        )
        < 33 * 1024**2
    )
    assert rows_of(exported_df.select("id", F.length("meta"))) == [
        (id, 100_000) for id in range(500)
    ]
