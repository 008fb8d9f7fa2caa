"""Tests for preparation stage outputs and resuming interrupted runs."""

import csv
import shutil
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from fareband.operators.encoding import Encoding
from fareband.plans import preparation
from fareband.plans.cleaning import clean
from fareband.plans.cleaning_sql import STABLE_OFFER_SAMPLE
from fareband.plans.csv_exchange import export_offers_csv, ingest_offer_csv
from fareband.plans.preparation import (
    CHART_FILE,
    COLUMN_COUNTS,
    CORRELATION,
    CORRELATION_CHART,
    ENCODING,
    PRICE_CHART,
    PRICE_HISTOGRAM,
    PRICE_MARKS,
    SAMPLE,
    TRAINING_TABLE,
    prepare_all_stages,
    read_column_counts,
    resume_preparation,
)
from fareband.plans.shared_sql import IS_CLEAN
from fareband.schemas import OFFER_COLUMNS
from fareband.sources.outputs import MissingOutputError, OutputDir
from fareband.sources.tables import read_offers
from tests.support import (
    assert_same_rows,
    offer,
    rows_of,
    run_sql,
    utc,
    write_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def finished(spark, data_dir, tmp_path_factory) -> OutputDir:
    out = OutputDir(spark, tmp_path_factory.mktemp("finished"))
    prepare_all_stages(spark, data_dir, out.path)
    return out


def reused_stages(report) -> list[str]:
    return [row.stage for row in report.collect() if row.reused]


def test_stage_outputs_are_consistent(spark, data_dir, finished):
    assert_same_rows(finished.read(SAMPLE), run_sql(data_dir, STABLE_OFFER_SAMPLE))
    training_df = finished.read(TRAINING_TABLE)
    bin_totals = (
        finished.read(PRICE_HISTOGRAM)
        .agg(F.count("*"), F.sum("n"), F.sum("n_marks"))
        .first()
    )
    assert (
        bin_totals == (50, training_df.count(), finished.read(PRICE_MARKS).count())
        and bin_totals[2] == 14
    )

    encoding = Encoding.load(spark, finished.require(ENCODING).path)
    assert_same_rows(
        encoding.apply(training_df.select("id", *OFFER_COLUMNS)).select(
            training_df.columns
        ),
        training_df,
    )


def test_charts_match_saved_data(finished):
    def find_elements(chart: str, tag: str) -> list[ElementTree.Element]:
        return ElementTree.parse(
            Path(finished.require(chart).path, CHART_FILE)
        ).findall(f"{{*}}{tag}")

    heights = [
        float(bar.get("height"))
        for bar in sorted(
            find_elements(PRICE_CHART, "rect"), key=lambda b: float(b.get("x"))
        )
    ]
    counts = [row.n for row in sorted(finished.read(PRICE_HISTOGRAM).collect())]
    assert [height / max(heights) for height in heights] == pytest.approx(
        [n / max(counts) for n in counts]
    )
    assert len(find_elements(PRICE_CHART, "line")) == 14

    expected_labels = {f"{row.r:.3f}" for row in finished.read(CORRELATION).collect()}
    assert expected_labels <= {
        element.text for element in find_elements(CORRELATION_CHART, "text")
    }
    assert len(find_elements(CORRELATION_CHART, "rect")) == 36


def test_value_counts_are_saved_per_column_with_original_type(
    spark, awkward_dir, tmp_path
):
    preparation.profile_column_counts(spark, awkward_dir, tmp_path)
    out = OutputDir(spark, tmp_path)
    for column in OFFER_COLUMNS:
        query = f"SELECT {column}, count(*) AS count FROM ticket_offers WHERE {IS_CLEAN} GROUP BY 1"
        assert_same_rows(
            read_column_counts(out, column).drop("id"), run_sql(awkward_dir, query)
        )
        for path in Path(out.require(COLUMN_COUNTS).path, column).glob("*.csv"):
            with path.open(encoding="utf-8", newline="") as csv_file:
                assert next(csv.reader(csv_file)) == ["id", column, "count"]


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, data_dir, finished, tmp_path
):
    # Simulate a run that crashed while writing the training table.
    for name in (SAMPLE, COLUMN_COUNTS, PRICE_MARKS):
        shutil.copytree(Path(finished.path, name), tmp_path / name)
    uncommitted_dir = tmp_path / "_history" / TRAINING_TABLE / "v000001"
    shutil.copytree(
        Path(finished.path, TRAINING_TABLE),
        uncommitted_dir,
        ignore=shutil.ignore_patterns("_*"),
    )

    report = resume_preparation(spark, data_dir, tmp_path)

    n_counts = sum(
        read_column_counts(finished, column).count() for column in OFFER_COLUMNS
    )
    assert report.collect() == [
        ("sample", finished.read(SAMPLE).count(), True),
        ("counts", n_counts, True),
        ("encoded", finished.read(TRAINING_TABLE).count(), False),
        ("correlation", 36, False),
    ]
    resumed = OutputDir(spark, tmp_path)
    assert resumed.require(SAMPLE).name == finished.require(SAMPLE).name
    for name in (TRAINING_TABLE, PRICE_HISTOGRAM, CORRELATION):
        assert_same_rows(resumed.read(name), finished.read(name))


def test_outputs_are_reused_only_when_inputs_are_unchanged(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", ticket_offers=[offer(1)])
    assert (
        reused_stages(resume_preparation(spark, input_dir, tmp_path, share=1.0)) == []
    )
    assert (
        len(reused_stages(resume_preparation(spark, input_dir, tmp_path, share=1.0)))
        == 4
    )
    assert (
        reused_stages(resume_preparation(spark, input_dir, tmp_path, share=0.9)) == []
    )
    write_rows(
        tmp_path / "in" / "ticket_offers.parquet", "ticket_offers", [offer(1), offer(2)]
    )
    assert (
        reused_stages(resume_preparation(spark, input_dir, tmp_path, share=0.9)) == []
    )


@pytest.mark.parametrize(
    ("stage", "missing"),
    [
        (preparation.clean_and_sample_offers, "ingested_offers"),
        (preparation.profile_column_counts, SAMPLE),
        (preparation.encode_training_table, SAMPLE),
        (preparation.feature_correlation_matrix, TRAINING_TABLE),
    ],
)
def test_stage_error_names_missing_input(spark, tmp_path, stage, missing):
    with pytest.raises(MissingOutputError, match=f"no finished '{missing}'"):
        stage(spark, output_dir=tmp_path)


def test_sample_from_csv_matches_sample_from_table(spark, tmp_path):
    offers = [
        offer(id, price=id / 7, meta='{\n"a": "b,\\""}', origin="two\nlines")
        for id in range(50)
    ]
    input_dir = write_tables(tmp_path / "in", ticket_offers=offers)
    out = OutputDir(spark, tmp_path)
    export_offers_csv(spark, input_dir, out.path)
    csv_dir = out.require("offers_csv").path
    assert_same_rows(
        preparation.clean_and_sample_offers(
            spark, csv_dir, source="multiline_csv", share=1.0
        ),
        preparation.clean_and_sample_offers(spark, input_dir, share=1.0),
    )


def test_sample_from_ingested_offers(spark, awkward_dir, tmp_path):
    ingested = ingest_offer_csv(spark, awkward_dir, tmp_path)
    sample = preparation.clean_and_sample_offers(spark, output_dir=tmp_path, share=1.0)
    assert_same_rows(sample, clean(ingested))


def test_training_table_parses_string_timestamps(spark, tmp_path):
    raw_timestamps = [
        "2024-03-01 08:00:00",
        "2024-03-01T09:00:00.5+01:00",
        "2024-03-02",
        "soon",
        None,
    ]
    input_dir = write_tables(
        tmp_path, ticket_offers=map(offer, range(len(raw_timestamps)))
    )
    departure = F.lit(raw_timestamps)[F.col("id").cast("int")]
    offers = clean(read_offers(spark, input_dir), "id").withColumn(
        "departure", departure
    )
    encoded = preparation.write_training_table(OutputDir(spark), offers)
    timestamps = [
        timestamp for _, timestamp in rows_of(encoded.select("id", "departure"))
    ]
    assert timestamps == [
        utc(2024, 3, 1, 8),
        utc(2024, 3, 1, 8, 0, 0, 500_000),
        utc(2024, 3, 2),
        None,
        None,
    ]
