"""Read CSV files of any size into numbered records, without assigning a whole file to one task.

Files are read line by line in input splits. Only per-split statistics are sorted, and line numbers
are derived from the resulting offsets. Multiline records (quoted fields containing line breaks) are
then located by their first and last lines, which are among the few with an odd number of quotes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fareband.functions.csv_fields import (
    Spellings,
    closes_record,
    continues_record,
    opens_record,
    split_record,
)
from fareband.operators.csv_lines import parse_lines
from fareband.operators.lookups import join_lookup, filter_by_keys
from fareband.operators.ordering import number_rows, running_totals
from fareband.operators.sizing import Measured, checkpoint, materialize
from fareband.sources.csv_files import relative_file_path, read_line_splits

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")

_LINES_PER_CHUNK = 100_000


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files at or under ``path``, returning ``LINE_COLUMNS`` and ``line_end``.

    ``line_no`` is 1-based within each file. ``line_id`` is 0-based across all files, ordered by path.
    """
    # Input splits depend on the current cluster state, so checkpoint to read the files only once.
    lines_df = checkpoint(read_line_splits(spark, path))
    stats_df = lines_df.groupBy("file_path", "split").agg(
        F.min("place").alias("first_place"), F.count("*").alias("n")
    )
    splits = materialize(
        stats_df.withColumns(
            {"file_name": relative_file_path(spark, path), "n_in_file": F.col("n")}
        )
    )
    global_offsets = splits.narrowed(running_totals(splits, [], ["file_path", "split"]))
    offsets = materialize(
        running_totals(global_offsets, ["file_path"], ["split"], ["n_in_file"])
    )

    index_in_split = F.col("place") - F.col("first_place")
    line_no = F.col("n_in_file_before") + index_in_split + 1
    id_cols = {
        "line_id": F.col("n_before") + index_in_split,
        "line_no": line_no.cast("int"),
    }
    return (
        join_lookup(lines_df, offsets, ["file_path", "split"])
        .withColumns(id_cols)
        .select(*LINE_COLUMNS, "line_end")
    )


def find_header(
    lines_df: DataFrame, known_schema: StructType
) -> tuple[StructType, str]:
    """Detect the CSV header and return its schema and raw text. Known columns take their types from ``known_schema``.

    A file's first line is a header if most of its fields are known column names. If no header is found,
    all known columns are assumed, in schema order. Raises ``ValueError`` if the files' headers differ.
    """
    names = split_record(F.col("line_text"))
    is_header = 2 * F.size(
        F.array_intersect(names, F.lit(known_schema.names))
    ) > F.size(names)
    headers = (
        lines_df.filter((F.col("line_no") == 1) & is_header)
        .select(names, "line_text")
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise ValueError(
            f"The files have different headers: {headers[0].line_text!r} and {headers[1].line_text!r}."
        )
    header_names, header_text = (
        headers[0] if headers else (known_schema.names, ",".join(known_schema.names))
    )
    fields = (
        (
            known_schema[name]
            if name in known_schema.names
            else StructField(f"_unknown_{i}", StringType())
        )
        for i, name in enumerate(header_names)
    )
    return StructType(list(fields)), header_text


def merge_multiline_records(
    lines_df: DataFrame, schema: StructType, spellings: Spellings
) -> DataFrame:
    """Merge the numbered lines of each valid multiline record into one row, keeping the first line's position.

    Only valid records are merged, so an unbalanced quote affects its own line and never subsequent ones.
    """
    spans_df = checkpoint(_find_quoted_spans(lines_df))
    is_boundary = (F.col("line_id") == F.col("first_id")) | (
        F.col("line_id") == F.col("last_id")
    )
    invalid = materialize(
        spans_df.filter(~is_boundary & ~continues_record(F.col("line_text")))
        .select("span")
        .distinct()
    )
    line = F.when(
        F.col("line_id") < F.col("last_id"), F.concat("line_text", "line_end")
    ).otherwise(F.col("line_text"))
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_id", line.alias("text"))))["text"],
        "",
    )
    id_cols = (F.min(column).alias(column) for column in LINE_COLUMNS[:-1])
    records_df = (
        filter_by_keys(spans_df, invalid, "left_anti")
        .groupBy("span")
        .agg(*id_cols, text.alias("line_text"))
    )
    valid_df = checkpoint(
        parse_lines(records_df, schema, spellings)
        .filter(F.isnull("reason"))
        .select(records_df.columns)
    )

    span_ids = _drop_overlapping_spans(materialize(valid_df.select("span")))
    line_ids = materialize(
        filter_by_keys(spans_df, span_ids, "left_semi").select("line_id")
    )
    single_df = filter_by_keys(lines_df, line_ids, "left_anti")
    multi_df = filter_by_keys(valid_df, span_ids, "left_semi")
    return single_df.select(*LINE_COLUMNS).union(multi_df.select(*LINE_COLUMNS))


def _find_quoted_spans(lines_df: DataFrame) -> DataFrame:
    """Return the lines of each candidate multiline record, tagged with ``span``, ``first_id`` and ``last_id``.

    A span runs from a line that opens a record to the next that could close it. Spans that share a
    line have consecutive numbers.
    """
    text = F.col("line_text")
    bounds_df = lines_df.filter(F.regexp_count(text, F.lit('"')) % 2 == 1).select(
        "line_id",
        "file_name",
        opens_record(text).alias("opens"),
        closes_record(text).alias("closes"),
    )
    bounds_df = checkpoint(number_rows(materialize(bounds_df), [], ["line_id"], "span"))
    starts_df = bounds_df.filter("opens").select(
        "span", "file_name", F.col("line_id").alias("first_id")
    )
    ends_df = (
        bounds_df.filter("closes")
        .select(F.col("span") - 1, "file_name", "line_id")
        .toDF("span", "file_name", "last_id")
    )
    spans_df = starts_df.join(ends_df, ["span", "file_name"]).drop("file_name")
    # Two unbalanced quotes can be very far apart, so generate the ids between them in chunks.
    chunks_df = spans_df.withColumn(
        "start", F.explode(F.sequence("first_id", "last_id", F.lit(_LINES_PER_CHUNK)))
    )
    line_ids = F.sequence(
        "start", F.least(F.col("start") + _LINES_PER_CHUNK - 1, "last_id")
    )
    span_lookup = materialize(
        chunks_df.withColumn("line_id", F.explode(line_ids)).drop("start")
    )
    return lines_df.join(
        F.broadcast(span_lookup.frame) if span_lookup.is_small else span_lookup.frame,
        "line_id",
    )


def _drop_overlapping_spans(spans: Measured) -> Measured:
    """Keep every other span, starting with the first, in each run of spans that share a boundary line."""
    ranked_df = number_rows(spans, [], ["span"], "rank")
    runs = materialize(
        ranked_df.select("span", (F.col("span") - F.col("rank")).alias("chain"))
    )
    return materialize(
        number_rows(runs, ["chain"], ["span"], "link")
        .filter(F.col("link") % 2 == 0)
        .select("span")
    )
