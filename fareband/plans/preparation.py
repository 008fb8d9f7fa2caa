"""The four stages that prepare training data from raw offers: sample, count, encode, correlate.

Each stage can run independently. It reads the input tables if ``data_dir`` is given, and otherwise
reads the upstream stage's output from the output directory.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareband.charts import heat_map_svg, histogram_svg
from fareband.functions.lots import SAMPLE_FRACTION
from fareband.functions.rules import has_features, has_usable_price, is_clean
from fareband.operators.association import correlation_matrix
from fareband.operators.counts import numbered_value_counts, value_column
from fareband.operators.csv_lines import set_bad_lines_aside
from fareband.operators.encoding import OfferProfile, with_timestamps
from fareband.operators.sizing import checkpoint
from fareband.plans.cleaning import clean, stable_sample
from fareband.plans.csv_exchange import (
    INGESTED,
    ingest_offer_csv,
    read_ingested,
    read_records,
)
from fareband.schemas import ENCODED_COLUMNS, OFFER_COLUMNS, RAW_OFFER
from fareband.session import map_concurrently
from fareband.sources.csv_files import read_csv, write_csv
from fareband.sources.files import fingerprint
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import OfferSource, offers_path, read_offers, read_table

SAMPLE = "sample"
RECORD_COUNTS = "record_counts"
COLUMN_COUNTS = "column_counts"
TRAINING_TABLE = "training_table"
ENCODING = "encoding"
PRICE_HISTOGRAM = "price_histogram"
PRICE_MARKS = "price_marks"
PRICE_CHART = "price_chart"
CORRELATION = "correlation"
CORRELATION_CHART = "correlation_chart"

CHART_FILE = "chart.svg"


def clean_and_sample_offers(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    *,
    source: OfferSource = "table",
    share: float = SAMPLE_FRACTION,
    seed: int = 1,
) -> DataFrame:
    """Stage 1: filter to valid Flexible offers, select the eight relevant columns, and write a random sample.

    CSV input first goes through ``ingest_offer_csv``, which quarantines and counts bad records. Without
    ``data_dir``, the previously ingested offers are used.
    """
    out = OutputDir(spark, output_dir)
    raw_offers = _raw_offers(out, data_dir, source) if data_dir else read_ingested(out)
    write_sample(out, clean(raw_offers).sample(share, seed))
    return out.read(SAMPLE)


def raw_csv_to_clean_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: float = SAMPLE_FRACTION,
    seed: int = 1,
) -> DataFrame:
    """Run stage 1 on raw CSV files from any source, tracking the outcome of every record.

    ``data_dir`` contains one directory per source, all parsed with the same rules: quoted line breaks
    and export-specific value formats are accepted, and malformed input yields one bad record per
    line. The result marks each record as ``bad``, ``dropped`` by the cleaning rules or ``clean``,
    and flags whether it was sampled. Records are written to ``ingested_offers`` with their source
    locations and rejection reasons, and their counts to ``record_counts``.
    """
    outcome = (
        F.when(F.isnotnull("reason"), "bad")
        .when(is_clean(), "clean")
        .otherwise("dropped")
    )
    records = read_records(spark, data_dir, "multiline_csv", "any").withColumn(
        "outcome", outcome
    )
    # Hash the record's location so the sample is reproducible on any cluster and duplicates are sampled independently.
    is_sampled = (
        F.pmod(F.xxhash64("line_id", F.lit(seed)), F.lit(2**32)) < share * 2**32
    )
    records = records.withColumn(
        "in_sample", (F.col("outcome") == "clean") & is_sampled
    )
    out = OutputDir(spark, output_dir)
    out.write(INGESTED, set_bad_lines_aside(records), partition_by="status")

    ingested = out.read(INGESTED).withColumn(
        "source", F.substring_index("file_name", "/", 1)
    )
    counts = (
        F.count_if(F.col("outcome") == name).alias(f"n_{name}")
        for name in ("bad", "dropped", "clean")
    )
    out.write_csv(
        RECORD_COUNTS,
        ingested.groupBy("source").agg(
            *counts, F.count_if("in_sample").alias("n_sampled")
        ),
    )
    write_sample(out, ingested.filter("in_sample").select(*OFFER_COLUMNS))
    column_names = (name for name in ("id", *OFFER_COLUMNS) if name in ingested.columns)
    value_exprs = (
        F.when(F.isnull("reason"), F.col(name)).alias(name) for name in column_names
    )
    return ingested.select("source", *value_exprs, "outcome", "in_sample")


def profile_column_counts(
    spark: SparkSession, data_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Stage 2: compute value counts for each column of the clean offers, and write one directory per column."""
    out = OutputDir(spark, output_dir)
    return write_column_counts(out, _clean_offers_or_sample(out, data_dir))


def encode_training_table(
    spark: SparkSession, data_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Stage 3: write the training table, with category codes, duration buckets and the price band as label.

    Also writes the code mappings, band boundaries, and the price histogram data and chart.
    """
    out = OutputDir(spark, output_dir)
    return write_training_table(out, _clean_offers_or_sample(out, data_dir))


def feature_correlation_matrix(
    spark: SparkSession, data_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Stage 4: write the Pearson correlation matrix and heat map for the five encoded features and the price band."""
    out = OutputDir(spark, output_dir)
    encoded = (
        read_table(spark, data_dir, "coded_offers")
        if data_dir
        else out.read(TRAINING_TABLE)
    )
    write_correlation(out, encoded)
    return out.read(CORRELATION).drop("n_rows")


def prepare_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: OfferSource = "table",
    share: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Run the four stages in order on a deterministic sample keyed by id, and return the correlation matrix."""
    out = OutputDir(spark, output_dir)
    run_stages(out, data_dir, source, share)
    return out.read(CORRELATION).drop("r_rounded")


def resume_preparation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    source: OfferSource = "table",
    share: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Resume an interrupted ``prepare_all_stages`` run, and report each stage's row count and whether it was reused."""
    out = OutputDir(spark, output_dir)
    reused = run_stages(out, data_dir, source, share, resume=True)
    reports = (
        stage.stored_rows(out).agg(
            F.lit(stage.name).alias("stage"),
            F.count("*").alias("n_rows"),
            F.lit(stage.name in reused).alias("reused"),
        )
        for stage in STAGES
    )
    return reduce(DataFrame.union, reports)


def write_sample(out: OutputDir, sample: DataFrame, **notes: str) -> None:
    out.write_csv(SAMPLE, sample, **notes)


def write_column_counts(out: OutputDir, offers: DataFrame, **notes: str) -> DataFrame:
    """Write ``id``, value and ``count`` to one directory per column, and return all counts as one DataFrame."""
    counts = checkpoint(numbered_value_counts(offers, OFFER_COLUMNS))

    def get_column_counts(column: str) -> DataFrame:
        values = counts.filter(F.col("column_name") == column)
        return values.select(
            "id", value_column(offers.schema[column].dataType), "n"
        ).toDF("id", column, "count")

    with out.publishing(COLUMN_COUNTS, **notes) as path:
        map_concurrently(
            out.spark,
            lambda name: write_csv(get_column_counts(name), f"{path}/{name}"),
            OFFER_COLUMNS,
        )
    return counts


def read_column_counts(out: OutputDir, column: str) -> DataFrame:
    """Read the value counts written by ``write_column_counts`` for one column."""
    schema = StructType().add("id", "long").add(RAW_OFFER[column]).add("count", "long")
    return read_csv(out.spark, f"{out.require(COLUMN_COUNTS).path}/{column}", schema)


def write_training_table(out: OutputDir, offers: DataFrame, **notes: str) -> DataFrame:
    """Fit an encoding on the clean, encodable offers, then write and return the encoded rows.

    Requires two scans, and shuffles the offers only when a column's cardinality is too high to
    broadcast. If there is no ``id`` column, a ``row_id`` is stored as the key for train/test splits.
    """
    valid_offers = with_timestamps(offers).filter(has_usable_price() & has_features())
    profile = OfferProfile.of(valid_offers)
    encoding = profile.encoding()
    encoded = encoding.apply(valid_offers).select(*offers.columns, *ENCODED_COLUMNS)
    output_df = (
        encoded
        if "id" in offers.columns
        else encoded.withColumn("row_id", F.monotonically_increasing_id())
    )

    def write_encoding() -> None:
        with out.new_version(ENCODING, **notes) as path:
            encoding.save(out.spark, path)

    def write_histogram() -> None:
        out.write_csv(PRICE_HISTOGRAM, profile.price_histogram(), **notes)
        chart = histogram_svg(
            out.read(PRICE_HISTOGRAM).collect(), profile.quantiles["price"]
        )
        out.write_text(PRICE_CHART, CHART_FILE, chart, **notes)

    write_tasks = (
        lambda: out.write_csv(TRAINING_TABLE, output_df, **notes),
        lambda: out.write_csv(PRICE_MARKS, profile.price_marks(), **notes),
        write_histogram,
        write_encoding,
    )
    map_concurrently(out.spark, call, write_tasks)
    return out.read(TRAINING_TABLE).select(encoded.columns)


def write_correlation(out: OutputDir, coded: DataFrame, **notes: str) -> None:
    matrix = correlation_matrix(coded, ENCODED_COLUMNS)
    out.write_csv(CORRELATION, matrix.withColumn("r_rounded", F.round("r", 3)), **notes)
    chart = heat_map_svg(out.read(CORRELATION).collect(), ENCODED_COLUMNS)
    out.write_text(CORRELATION_CHART, CHART_FILE, chart, **notes)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. ``reads`` names its upstream output, and ``outputs`` lists its own, primary output first."""

    name: str
    write: Callable[..., object]
    reads: str | None
    outputs: tuple[str, ...]

    def is_finished(self, out: OutputDir, made_from: str) -> bool:
        """Return whether all outputs are complete and were built from the input version ``made_from``."""
        versions = map(out.latest, self.outputs)
        return all(
            version and version.notes.get("made_from") == made_from
            for version in versions
        )

    def stored_rows(self, out: OutputDir) -> DataFrame:
        if self.outputs[0] == COLUMN_COUNTS:
            return reduce(
                DataFrame.union,
                (read_column_counts(out, name).select("id") for name in OFFER_COLUMNS),
            )
        return out.read(self.outputs[0])


STAGES = (
    Stage("sample", write_sample, None, (SAMPLE,)),
    Stage("counts", write_column_counts, SAMPLE, (COLUMN_COUNTS,)),
    Stage(
        "encoded",
        write_training_table,
        SAMPLE,
        (TRAINING_TABLE, ENCODING, PRICE_HISTOGRAM, PRICE_MARKS, PRICE_CHART),
    ),
    Stage(
        "correlation",
        write_correlation,
        TRAINING_TABLE,
        (CORRELATION, CORRELATION_CHART),
    ),
)


def run_stages(
    out: OutputDir,
    data_dir: str,
    source: OfferSource = "table",
    share: float = SAMPLE_FRACTION,
    *,
    resume: bool = False,
) -> set[str]:
    """Run the stages in dependency order, and return the names of those whose outputs were reused.

    With ``resume``, a completed stage is skipped unless the raw files, the sample fraction or its
    upstream output have changed.
    """
    raw_version = f"{share} of {fingerprint(out.spark, offers_path(data_dir, source))}"
    reused = set()
    for stage in STAGES:
        input_version = (
            f"{stage.reads}/{out.require(stage.reads).name}"
            if stage.reads
            else raw_version
        )
        if resume and stage.is_finished(out, input_version):
            reused.add(stage.name)
        elif stage.reads:
            stage.write(out, out.read(stage.reads), made_from=input_version)
        else:
            sample = stable_sample(
                clean(_raw_offers(out, data_dir, source), "id"), share
            )
            stage.write(out, sample, made_from=input_version)
    return reused


def _raw_offers(out: OutputDir, data_dir: str, source: OfferSource) -> DataFrame:
    if source == "table":
        return read_offers(out.spark, data_dir)
    return ingest_offer_csv(
        out.spark, data_dir, out.path, source=source, spellings="any"
    )


def _clean_offers_or_sample(out: OutputDir, data_dir: str | None) -> DataFrame:
    return clean(read_offers(out.spark, data_dir)) if data_dir else out.read(SAMPLE)


JOBS = (
    clean_and_sample_offers,
    raw_csv_to_clean_sample,
    profile_column_counts,
    encode_training_table,
    feature_correlation_matrix,
    prepare_all_stages,
    resume_preparation,
)
