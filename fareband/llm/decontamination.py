"""Detect and remove benchmark-contaminated training documents using suffix arrays over the training text.

Each task builds a word-level suffix array for one shard of documents at a time, then binary-searches it for every
suffix of every benchmark item. The documents are never shuffled. The benchmark is sent to the tasks in blocks of
bounded size, with one pass over the documents per block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.llm.arrays import (
    coverage_mask,
    to_list_array,
    concat_ranges,
    find_runs,
    to_struct_array,
    text_slices,
)
from fareband.llm.staging import limit_text_batches, checkpoint_frame, materialise
from fareband.llm.suffix_array import Matches, SuffixArray
from fareband.llm.words import LETTERS_AND_DIGITS, Words

BLOCK_BYTES = 8 * 1024**2
_SHARD_BYTES = 2 * 1024**2
_FINDINGS_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<bigint>, "
    "matches: array<struct<first_word: bigint, n_words: bigint>>>"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report benchmark overlap for each row of ``docs_df`` as ``(doc_id, n_words, n_hit, item_ids, matches)``.

    ``docs_df`` requires ``doc_id`` and ``text``, and ``benchmark_df`` an integer ``item_id`` and ``text``; other
    columns are ignored. Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    ``window`` consecutive words of an item, or the whole item if it is shorter. ``matches`` lists the maximal exact
    matches that contain a window, as ``(first_word, n_words)`` with zero-based positions. ``n_hit`` is the number
    of words they cover, and ``item_ids`` lists all items with a matching window in ascending order.

    Texts that are null or contain no words never match, on either side, and long texts are not truncated. ``doc_id``
    is passed through unchanged. Items are deduplicated, and an item with a null ID counts towards ``n_hit`` but is
    omitted from ``item_ids``. An empty benchmark leaves all documents clean, and an empty ``docs_df`` returns no rows.
    """
    return _search_benchmark(
        docs_df, F.col("doc_id"), benchmark_df, window, block_bytes
    ).select(F.col("row").alias("doc_id"), "findings.*")


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs_df`` for which ``find_contamination`` finds no match, preserving all columns."""
    findings_df = _search_benchmark(
        docs_df, F.struct("*"), benchmark_df, window, block_bytes
    )
    return findings_df.filter(F.col("findings.n_hit") == 0).select("row.*")


def longest_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each item suffix's longest prefix match as ``(item_id, item_word, n_words, doc_id, doc_word)``.

    This shows how much of a benchmark appears in the corpus at any window size. Ties are broken by the smallest
    ``doc_id``, then ``doc_word``. Suffixes whose first word does not occur in any document are omitted, and
    documents with a null ID are skipped.
    """
    texts_df = docs_df.select(F.col("doc_id").cast("bigint"), "text").dropna()
    schema = "item_id bigint, item_word bigint, n_words bigint, doc_id bigint, doc_word bigint"
    best_df = docs_df.sparkSession.createDataFrame([], schema)
    for items in _iter_benchmark_blocks(benchmark_df, block_bytes):

        def search_partition(
            batches: Iterator[pa.RecordBatch], items: _BenchmarkBlock = items
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in text_slices(batch["text"], _SHARD_BYTES):
                    yield _longest_per_suffix(batch[rows].sort_by("doc_id"), items)

        matches_by_suffix = best_df.union(
            texts_df.mapInArrow(search_partition, schema)
        ).groupBy("item_id", "item_word")
        match = F.struct("n_words", "doc_id", "doc_word")
        sort_key = F.struct(-F.col("n_words"), "doc_id", "doc_word")
        best_df = checkpoint_frame(
            matches_by_suffix.agg(F.min_by(match, sort_key).alias("best")).select(
                "item_id", "item_word", "best.*"
            )
        )
    return best_df


class _WordSequence:
    """The concatenated words of several texts, with a separator after each text so matches cannot span texts."""

    def __init__(self, texts: pa.Array):
        self.words = Words.of(texts, LETTERS_AND_DIGITS)
        self.starts = self.words.offsets[:-1] + np.arange(len(texts))
        self.owners = np.repeat(
            np.arange(len(texts), dtype=np.int32), self.words.counts + 1
        )

    def symbols(
        self, word_ids: np.ndarray, separator_ids: np.ndarray | int
    ) -> np.ndarray:
        return np.insert(word_ids, self.words.offsets[1:], separator_ids)

    def word_numbers(self, positions: np.ndarray) -> np.ndarray:
        return positions - self.starts[self.owners[positions]]


class _BenchmarkBlock(_WordSequence):
    """A block of tokenised benchmark items and their IDs."""

    def __init__(self, items: pa.Table):
        super().__init__(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()


class _Shard(_WordSequence):
    """A shard of tokenised documents and its suffix array."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self.array = SuffixArray(
            self.symbols(
                self.words.ids, len(self.words.vocabulary) + np.arange(len(texts))
            )
        )

    def search(self, items: _BenchmarkBlock) -> Iterator[Matches]:
        local_ids = (
            pc.index_in(items.words.vocabulary, self.words.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        return self.array.search(items.symbols(local_ids[items.words.ids], -1))

    def occurrences(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the distinct suffix array ranges of one match length to a range start and position per occurrence."""
        lows, first_indices = np.unique(lows, return_index=True)
        counts = highs[first_indices] - lows
        return (
            np.repeat(lows, counts),
            self.array.positions[concat_ranges(lows, counts)],
        )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Measure the deduplicated benchmark and collect it to the driver one block of about ``block_bytes`` at a time."""
    limit_text_batches(benchmark_df.sparkSession)
    items = materialise(
        benchmark_df.select(F.col("item_id").cast("bigint"), "text").distinct()
    )
    n_blocks = math.ceil(items.n_bytes / block_bytes) or 1
    for block_index in range(n_blocks):
        yield _BenchmarkBlock(
            items.frame.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_index
            ).toArrow()
        )


def _search_benchmark(
    docs_df: DataFrame,
    passthrough: Column,
    benchmark_df: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Return ``(row, text, findings)``, accumulating the findings across all benchmark blocks."""
    if window < 1:
        raise ValueError("window must be at least 1.")
    findings_df = docs_df.select(
        passthrough.alias("row"),
        "text",
        F.lit(None).cast(_FINDINGS_SCHEMA).alias("findings"),
    )
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark_df, block_bytes)
    ):
        findings_df = (
            checkpoint_frame(findings_df) if block_index else findings_df
        ).withColumn("findings", _accumulate_findings(items, window))
    return findings_df


def _accumulate_findings(items: _BenchmarkBlock, window: int) -> Column:
    @F.arrow_udf(_FINDINGS_SCHEMA)
    def search_batch(texts: pa.Array, previous_findings: pa.Array) -> pa.Array:
        shard_slices = text_slices(texts, _SHARD_BYTES)
        return pa.concat_arrays(
            [
                _search_shard(
                    _Shard(texts[rows]), items, window, previous_findings[rows]
                )
                for rows in shard_slices
            ]
        )

    return search_batch("text", "findings")


def _search_shard(
    shard: _Shard,
    items: _BenchmarkBlock,
    window: int,
    previous_findings: pa.StructArray,
) -> pa.StructArray:
    """Search a shard for a block of benchmark items and merge the results with each document's previous findings."""
    _, _, item_ids, matches = previous_findings.flatten()
    doc_item_pairs = [
        pa.table(
            {
                "doc": item_ids.value_parent_indices().cast(pa.int32()),
                "item_id": item_ids.flatten(),
            }
        )
    ]
    first_words, lengths = (field.to_numpy() for field in matches.flatten().flatten())
    max_lengths = np.zeros(len(shard.owners), np.int64)
    max_lengths[
        shard.starts[matches.value_parent_indices().to_numpy()] + first_words
    ] = lengths

    # For an item shorter than the window, only its first suffix can reach the required match length.
    required_lengths = np.minimum(items.words.counts, window)[items.owners]
    for length, suffixes, lows, highs in shard.search(items):
        is_long_enough = required_lengths[suffixes] <= length
        range_starts, positions = shard.occurrences(
            lows[is_long_enough], highs[is_long_enough]
        )
        max_lengths[positions] = np.maximum(max_lengths[positions], length)
        if (is_window := required_lengths[suffixes] == length).any():
            doc_ranges = _distinct(
                pa.table({"low": range_starts, "doc": shard.owners[positions]})
            )
            item_ranges = {
                "low": lows[is_window],
                "item_id": items.item_ids.take(items.owners[suffixes[is_window]]),
            }
            doc_item_pairs.append(
                doc_ranges.join(
                    _distinct(pa.table(item_ranges)), "low", use_threads=False
                ).drop_columns("low")
            )
    return _summarise_findings(
        shard, max_lengths, _distinct(pa.concat_tables(doc_item_pairs).drop_null())
    )


def _summarise_findings(
    shard: _Shard, max_lengths: np.ndarray, doc_item_pairs: pa.Table
) -> pa.StructArray:
    """Build per-document findings from the longest match at each position and the matched document-item pairs."""
    n_docs = len(shard.starts)
    starts = np.flatnonzero(max_lengths)
    # Keep only maximal matches: a match that ends no later than an earlier one is contained in it.
    starts = starts[find_runs(np.maximum.accumulate(starts + max_lengths[starts]))[0]]
    is_hit = coverage_mask(starts, starts + max_lengths[starts], len(max_lengths))
    matches = to_struct_array(
        first_word=shard.word_numbers(starts), n_words=max_lengths[starts]
    )
    doc_item_pairs = doc_item_pairs.sort_by(
        [("doc", "ascending"), ("item_id", "ascending")]
    )
    return to_struct_array(
        n_words=shard.words.counts,
        n_hit=np.bincount(shard.owners[is_hit], minlength=n_docs),
        item_ids=to_list_array(
            doc_item_pairs["item_id"].combine_chunks(),
            np.bincount(doc_item_pairs["doc"].to_numpy(), minlength=n_docs),
        ),
        matches=to_list_array(
            matches, np.bincount(shard.owners[starts], minlength=n_docs)
        ),
    )


def _longest_per_suffix(docs: pa.RecordBatch, items: _BenchmarkBlock) -> pa.RecordBatch:
    shard = _Shard(docs["text"])
    match_lengths, match_positions = np.zeros((2, len(items.owners)), np.int64)
    for length, suffixes, lows, highs in shard.search(items):
        range_starts, positions = shard.occurrences(lows, highs)
        run_offsets, _ = find_runs(range_starts)
        match_lengths[suffixes] = length
        match_positions[suffixes] = np.minimum.reduceat(positions, run_offsets)[
            np.searchsorted(range_starts[run_offsets], lows)
        ]
    suffixes = np.flatnonzero(match_lengths)
    return pa.record_batch(
        {
            "item_id": items.item_ids.take(items.owners[suffixes]),
            "item_word": items.word_numbers(suffixes),
            "n_words": match_lengths[suffixes],
            "doc_id": docs["doc_id"].take(shard.owners[match_positions[suffixes]]),
            "doc_word": shard.word_numbers(match_positions[suffixes]),
        }
    )


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
