"""Jobs that run each operator on a directory of corpus tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.llm.decontamination import find_contamination
from fareband.llm.extraction import extract_main_text
from fareband.llm.jaccard import jaccard_join
from fareband.llm.language import fit_language_model, identify_language
from fareband.llm.licences import known_licences, scan_licences
from fareband.llm.lines import dedup_lines
from fareband.llm.mixing import (
    QUALITY_TARGETS,
    fit_domain_model,
    mixing_rates,
    quality_domains,
)
from fareband.llm.substrings import remove_repeated_substrings
from fareband.llm.tables import read_corpus_table
from fareband.llm.top_k import is_finite_vector, top_k_inner_products
from fareband.llm.warc import normalise_archives, read_records, write_archives
from fareband.session import scratch_path

QUANTISATION_STEPS = 1024
QUERY_STRIDE = 100
N_FOLDS, HELD_OUT_FOLD = 4, 2


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by ID, ranked by inner product of quantised vectors."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(F.col("embedding"))
    )
    quantised = F.transform(
        "embedding",
        lambda component: F.floor(QUANTISATION_STEPS * component.cast("double")),
    )
    vectors = vectors.withColumn("embedding", quantised)
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, k=10
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates across sources for a target mix of good, poor and toxic text."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_domain_model(quality_domains(docs, labels))
    rates = mixing_rates(docs, model, QUALITY_TARGETS, carry=("doc_id", "source"))
    prob_cols = [
        F.coalesce(F.col("domain_chances")[name], F.lit(0.0)).alias(f"p_{name}")
        for name in QUALITY_TARGETS
    ]
    return rates.select("doc_id", "source", "n_tokens", *prob_cols, "rate", "n_copies")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard similarity threshold of 0.75."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), n_words=5, percent=75
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    deduplicated = dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word spans that occur more than once and return a digest of each document's remaining text."""
    deduplicated = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and read every record back through the index."""
    archive_dir = output_dir or scratch_path(spark)
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    records = read_records(normalise_archives(archives, archive_dir).index)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing the host's template and other boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding one of four folds out of training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", fold == HELD_OUT_FOLD
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-word benchmark matches, and summarise the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences that match a whole document or one of its lines or paragraphs."""
    return scan_licences(
        read_corpus_table(spark, data_dir, "documents"), known_licences(spark)
    )


JOBS = (
    exact_top_k,
    source_mixing,
    ngram_jaccard_join,
    fuzzy_line_dedup,
    substring_dedup,
    warc_round_trip,
    html_main_text,
    language_id,
    benchmark_contamination,
    licence_scan,
)
