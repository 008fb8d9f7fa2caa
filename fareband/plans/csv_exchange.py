"""Jobs that ingest offers from potentially malformed CSV files and export them losslessly to CSV."""

import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.csv_fields import Spellings
from fareband.operators.csv_lines import infer_types, parse_lines, set_bad_lines_aside
from fareband.operators.csv_records import (
    LINE_COLUMNS,
    find_header,
    merge_multiline_records,
    read_numbered_lines,
)
from fareband.operators.sizing import measure
from fareband.schemas import RAW_OFFER
from fareband.sources.csv_files import read_csv, read_lines
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import OfferSource, read_offers, read_table

log = logging.getLogger(__name__)

INGESTED = "ingested_offers"


def ingest_offer_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: OfferSource = "table",
    spellings: Spellings = "collector",
) -> DataFrame:
    """Parse raw CSV files into a typed table using the offer schema, and quarantine malformed lines.

    Each line is parsed once. Valid and malformed records are written to the ``status=good`` and
    ``status=quarantined`` partitions of one output, so they are published atomically. To ingest this
    library's own exports, use ``source="multiline_csv"`` and ``spellings="any"``.
    """
    out = OutputDir(spark, output_dir)
    out.write(
        INGESTED,
        set_bad_lines_aside(read_records(spark, data_dir, source, spellings)),
        partition_by="status",
    )
    counts = dict(out.read(INGESTED).groupBy("status").count().collect())
    n_valid = counts.get("good", 0)
    n_invalid = counts.get("quarantined", 0)
    log.log(
        logging.WARNING if n_invalid else logging.INFO,
        "%d records ingested, %d quarantined",
        n_valid,
        n_invalid,
    )
    return read_ingested(out)


def read_ingested(out: OutputDir) -> DataFrame:
    """Read the valid, typed offers written by ``ingest_offer_csv``, with their source file names."""
    valid_df = out.read(INGESTED).filter(F.col("status") == "good")
    return valid_df.select(
        "file_name", *(name for name in RAW_OFFER.names if name in valid_df.columns)
    )


def read_records(
    spark: SparkSession, data_dir: str, source: OfferSource, spellings: Spellings
) -> DataFrame:
    """Read CSV records with their source location, raw text, typed values and a ``reason`` if malformed.

    All CSV ingestion starts here. ``source="table"`` reads ``offer_csv_lines``; files match columns by header name.
    """
    if source == "table":
        return parse_lines(
            read_table(spark, data_dir, "offer_csv_lines"), RAW_OFFER, spellings
        )
    if source not in ("csv", "multiline_csv"):
        raise ValueError(f"Unknown source of offers: {source!r}.")
    lines = read_numbered_lines(spark, data_dir)
    schema, header = find_header(lines, RAW_OFFER)
    if source == "multiline_csv":
        lines = merge_multiline_records(lines, schema, spellings)
    records = parse_lines(lines.filter(F.col("line_text") != header), schema, spellings)
    return records.select(
        *LINE_COLUMNS,
        *(name for name in RAW_OFFER.names if name in schema.names),
        "reason",
    )


def quarantine_offer_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: OfferSource = "table",
    spellings: Spellings = "collector",
) -> DataFrame:
    """Write the raw CSV lines that fail schema validation, with their source location and failure reason."""
    invalid_df = read_records(spark, data_dir, source, spellings).filter(
        F.col("reason").isNotNull()
    )
    out = OutputDir(spark, output_dir)
    out.write("bad_csv_lines", invalid_df.select(*LINE_COLUMNS, "reason"))
    return out.read("bad_csv_lines")


def infer_csv_column_types(
    spark: SparkSession, data_dir: str, *, source: Literal["table", "csv"] = "table"
) -> DataFrame:
    """Infer each CSV file's column types from all of its lines to detect schema drift."""
    lines = (
        read_lines(spark.read, data_dir)
        if source == "csv"
        else read_table(spark, data_dir, "offer_csv_lines")
    )
    return infer_types(lines, RAW_OFFER)


def export_offers_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all raw offers to CSV and read them back as a downstream consumer would.

    All values round-trip unchanged, except that typical CSV readers parse empty strings as null. The
    files are always written to the ``offers_csv`` directory, and a rerun overwrites the data.
    """
    out = OutputDir(spark, output_dir)
    offers = read_offers(spark, data_dir)
    out.write_csv(
        "offers_csv",
        offers,
        row_bytes=measure(offers).n_bytes // max(offers.count(), 1),
    )
    return read_csv(
        spark, out.require("offers_csv").path, RAW_OFFER, empty_as_null=True
    )


JOBS = (
    ingest_offer_csv,
    quarantine_offer_csv,
    infer_csv_column_types,
    export_offers_csv,
)
