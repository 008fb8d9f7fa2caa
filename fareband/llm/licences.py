"""Detect licences by hashing canonicalised text, using only DataFrame operations.

Canonicalisation lowercases the text, keeps only letters and digits, removes copyright lines and normalises spelling
variants. Documents and known licence texts go through the same expressions and are joined on the SHA-256 of the
result. Matching is therefore exact: a licence with one word changed does not match.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.values import array_literal
from fareband.llm.licence_texts import (
    EQUIVALENT_PHRASES,
    EQUIVALENT_WORDS,
    RIGHTS_RESERVED,
    known_texts,
)
from fareband.llm.staging import skew_aware_join, materialise

# Matches copyright notices, but not lines of licence text that happen to start with "copyright".
_COPYRIGHT_LINE = r"^[^\p{L}\p{N}©]*?(©|\(c\)\s*+(copyright|\d{4})|copyright:?\s*+(©|\(c\)|\d{4}|[\[<{]))"
_CANONICAL_RIGHTS_RESERVED = "".join(filter(str.isalpha, RIGHTS_RESERVED.lower()))


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in ``(licence, text)`` catalogue of full texts, standard headers and one-line notices.

    Only notices are included for AGPL-3.0 and the Creative Commons NonCommercial and NoDerivatives licences.
    """
    entries = [{"licence": licence, "text": text} for licence, text in known_texts()]
    entries_array = array_literal(
        entries, "array<struct<licence: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(entries_array))


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Detect licences, returning ``(doc_id, canonical_sha256, licence, notices, licences)`` for every input row.

    ``docs`` requires ``doc_id`` and ``text``, and ``catalogue`` requires ``licence`` and ``text``; other columns are
    ignored. ``licence`` is set if the full text matches a catalogue entry. Lines and paragraphs (separated by blank
    lines) are also looked up, and ``notices`` lists their matches as ``(unit, number, licence)``. Numbering is
    zero-based and skips paragraphs with no words. ``licences`` is the sorted, deduplicated list of licences found.

    Text that is null or has no words gets the digest of the empty string and no licence. Long texts are never
    truncated. ``doc_id`` is passed through and duplicate rows are preserved. Catalogue rows with no name or no words
    are ignored, and if several names share a canonical text, the first in sort order is used. Either input may be
    empty.
    """
    reference = _canonicalise_texts(
        catalogue.select(F.col("licence").alias("name"), "text").dropna()
    ).filter(F.col("whole") != "")
    digests = materialise(
        reference.groupBy(F.sha2("whole", 256).alias("digest")).agg(
            F.min("name").alias("licence")
        )
    )

    # Notices depend on the text's layout, so include a hash of the raw text in the grouping key.
    canonical = _canonicalise_texts(
        docs.select("doc_id", F.xxhash64("text").alias("layout"), "text")
    )
    units = canonical.select("doc_id", "layout", F.inline(_lookup_units()))
    joined = skew_aware_join(
        units.withColumn("digest", F.sha2("words", 256)).drop("words"),
        digests,
        ["digest"],
        "left",
    )

    is_full_text = F.col("unit") == "text"
    is_match = F.col("licence").isNotNull()
    scanned = (
        joined.filter(is_full_text | is_match)
        .groupBy("doc_id", "layout")
        .agg(
            F.count_if(is_full_text).alias("n_rows"),
            F.max(F.when(is_full_text, F.col("digest"))).alias("canonical_sha256"),
            F.max(F.when(is_full_text, F.col("licence"))).alias("licence"),
            F.sort_array(
                F.collect_set(
                    F.when(~is_full_text, F.struct("unit", "number", "licence"))
                )
            ).alias("notices"),
        )
    )
    licences = F.sort_array(
        F.array_distinct(
            F.array_compact(F.array_append("notices.licence", F.col("licence")))
        )
    )
    with_duplicates = scanned.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return with_duplicates.select(
        "doc_id", "canonical_sha256", "licence", "notices", licences.alias("licences")
    )


def _canonicalise_texts(df: DataFrame) -> DataFrame:
    """Replace ``text`` with canonicalised ``lines``, ``paragraphs`` and ``whole`` (full text) columns."""
    normalised = F.replace(
        F.lower(F.coalesce("text", F.lit(""))), F.lit("&"), F.lit(" and ")
    )
    with_lines = df.withColumn(
        "lines", F.transform(F.split(normalised, "\n"), _canonicalise_line)
    ).drop("text")
    # Canonical lines contain no spaces, so a space can safely mark a blank line.
    with_breaks = F.array_join(
        F.transform("lines", lambda line: F.when(line == "", " ").otherwise(line)), ""
    )
    paragraphs = F.array_remove(F.split(_canonicalise_passage(with_breaks), " "), "")
    return with_lines.withColumn("paragraphs", paragraphs).withColumn(
        "whole", F.array_join("paragraphs", "")
    )


def _canonicalise_line(line: Column) -> Column:
    spelling_map = F.create_map(
        *map(F.lit, chain.from_iterable(EQUIVALENT_WORDS.items()))
    )
    words = F.transform(
        F.split(line, r"\P{javaLetterOrDigit}+"),
        lambda word: F.when(word.isin(*EQUIVALENT_WORDS), spelling_map[word]).otherwise(
            word
        ),
    )
    rights_reserved = F.when(
        line.rlike(r"all\s+rights\s+reserved"), _CANONICAL_RIGHTS_RESERVED
    ).otherwise("")
    return F.when(
        F.regexp_like(line, F.lit(_COPYRIGHT_LINE)), rights_reserved
    ).otherwise(F.array_join(words, ""))


def _canonicalise_passage(lines: Column) -> Column:
    """Apply the canonicalisation rules that span lines.

    "All rights reserved" is removed as part of the copyright notice unless it is the only text.
    """
    passage = F.replace(lines, F.lit(_CANONICAL_RIGHTS_RESERVED), F.lit(""))
    for variant, phrase in EQUIVALENT_PHRASES.items():
        passage = F.replace(passage, F.lit(variant), F.lit(phrase))
    return F.when(
        F.trim(lines) == _CANONICAL_RIGHTS_RESERVED, _CANONICAL_RIGHTS_RESERVED
    ).otherwise(passage)


def _lookup_units() -> Column:
    """Build ``(unit, number, words)`` structs for the full text, each paragraph and each line.

    If there is only one paragraph it is skipped, since it equals the full text.
    """

    def enumerate_units(unit: str, texts: Column) -> Column:
        def to_struct(words: Column, index: Column) -> Column:
            return F.struct(
                F.lit(unit).alias("unit"), index.alias("number"), words.alias("words")
            )

        return F.transform(texts, to_struct)

    paragraphs = F.when(F.size("paragraphs") > 1, F.col("paragraphs")).otherwise(
        F.array()
    )
    return F.concat(
        enumerate_units("text", F.array("whole")),
        enumerate_units("paragraph", paragraphs),
        enumerate_units("line", F.col("lines")),
    )
