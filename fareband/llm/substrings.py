"""Exact substring deduplication of a corpus using sharded Aho-Corasick automata.

1. Pack documents into shards. Each shard emits short fingerprints of its distinct word windows, which are shuffled
   to find those that occur more than once, within a shard or across shards.
2. Group the duplicate windows into *passages*: runs of windows that are consecutive in every occurrence. All shards
   split at the same boundaries, so a duplicate window always belongs to the same passage.
3. Verify candidate passages by counting their texts, which eliminates false positives from fingerprint collisions.
4. Each shard builds automata from its own verified passages and scans its documents with them. Documents are never
   matched against another shard's passages, so the work scales linearly with corpus size.
"""

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.functions.values import total
from fareband.llm.arrays import (
    coverage_mask,
    to_list_array,
    mixed,
    pack_by_address,
    concat_ranges,
    find_runs,
    to_struct_array,
    text_slices,
    unpack_array,
)
from fareband.llm.staging import (
    skew_aware_join,
    bucket_count,
    checkpoint_frame,
    materialise,
)
from fareband.llm.words import Words

_SHARD_BYTES = 2 * 1024**2
_TEXT_BYTES_PER_BUCKET = 8 * 1024**2
_WORDS_PER_AUTOMATON = 300_000
# Mean number of windows between content-defined passage boundaries. These extra splits keep the automata shallow.
_MEAN_PASSAGE_WINDOWS = 256
# Modulus (the largest 32-bit prime) and base of the polynomial position checksums.
_MARK_PRIME = 4_294_967_291
_MARK_BASE = 2_654_435_761
_SYMBOL_BITS = 6

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<first_word: bigint, n_words: bigint>>, kept_text string"
)


def remove_repeated_substrings(
    docs: DataFrame, window: int = 35, *, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Remove duplicate substrings, returning ``(doc_id, n_words, n_removed, removed, kept_text)`` per input row.

    ``docs`` requires an integer ``doc_id`` and a ``text`` column; other columns are ignored. Words are split on ASCII
    whitespace and compared exactly. A word is removed if it is part of a sequence of ``window`` words that also occurs
    elsewhere in the input, including in the same document. All occurrences are removed, so no tie-breaking is needed.
    ``removed`` lists zero-based ``(first_word, n_words)`` spans; ``kept_text`` joins the rest with single spaces.

    Null or blank texts have no words, and texts shorter than the window are retained. Long texts are never truncated.
    IDs are passed through and may be null or duplicated; duplicate rows count as separate occurrences. Empty input
    returns no rows. ``shard_bytes`` controls how much text a task holds in memory and does not affect the result.
    """
    shards = _pack_shards(docs, shard_bytes)
    passages = _confirmed_passages(shards, window).select(
        F.col("shard").alias("address"), "passage"
    )
    return (
        shards.groupBy("shard")
        .cogroup(passages.groupBy("address"))
        .applyInArrow(_remove_passages, _RESULT_SCHEMA)
    )


def recurring_passages(
    docs: DataFrame, window: int = 35, *, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Return ``(passage, n_occurrences)`` for each distinct passage that ``remove_repeated_substrings`` removes."""
    return (
        _confirmed_passages(_pack_shards(docs, shard_bytes), window)
        .select("passage", "n_occurrences")
        .distinct()
    )


def _pack_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Pack adjacent rows into compressed Arrow batches to avoid key skew, returning ``(shard, n_bytes, docs)``."""

    def serialise_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            for rows in text_slices(batch["text"], shard_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch[rows])
                yield pa.record_batch(
                    {
                        "n_bytes": [batch[rows].nbytes],
                        "docs": [sink.getvalue().to_pybytes()],
                    }
                )

    packed = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        serialise_shards, "n_bytes bigint, docs binary"
    )
    return checkpoint_frame(packed.withColumn("shard", F.monotonically_increasing_id()))


def _unpack_shard(docs: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(docs.as_buffer()).read_next_batch()


def _confirmed_passages(shards: DataFrame, window: int) -> DataFrame:
    """Return ``(shard, passage, n_occurrences)`` for each duplicate passage and each shard that contains it."""
    if window < 1:
        raise ValueError("window must be at least 1.")
    n_buckets = bucket_count(
        shards, shards.agg(total("n_bytes")).first()[0], _TEXT_BYTES_PER_BUCKET
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, docs in zip(batch["shard"].to_pylist(), batch["docs"]):
                yield _postings(
                    shard, Words.of(_unpack_shard(docs)["text"]), window, n_buckets
                )

    def extract_candidates(shard: pa.Table, duplicates: pa.Table) -> pa.Table:
        passages = _split_passages(
            Words.of(_unpack_shard(shard["docs"][0])["text"]),
            duplicates,
            window,
            n_buckets,
        )
        texts, counts = pc.value_counts(passages).flatten()
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(texts)),
                "passage": texts,
                "n": counts,
            }
        )

    postings = shards.mapInArrow(
        emit_postings,
        "address bigint, prints binary, marks binary, repeats binary, shard bigint",
    )
    duplicates_schema = "address bigint, prints binary, marks binary, bucket bigint"
    duplicates = checkpoint_frame(
        postings.groupBy("address").applyInArrow(
            _find_repeated_fingerprints, duplicates_schema
        )
    )
    by_shard = shards.groupBy("shard").cogroup(duplicates.groupBy("address"))
    candidates = by_shard.applyInArrow(
        extract_candidates, "shard bigint, passage string, n bigint"
    )
    candidates = checkpoint_frame(
        candidates.withColumn("digest", F.sha2("passage", 256))
    )
    counts = candidates.groupBy("digest").agg(F.sum("n").alias("n_occurrences"))
    return skew_aware_join(
        candidates, materialise(counts.filter(F.col("n_occurrences") > 1)), ["digest"]
    )


def _fingerprints(
    words: Words, window: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start position and fingerprint: a bucket ID in the high bits plus 32 hash bits.

    Bucket size is bounded, so the collision rate does not grow with the corpus.
    """
    starts, hashes = words.windows(window)
    return starts, hashes % np.uint64(n_buckets << 32)


def _postings(shard: int, words: Words, window: int, n_buckets: int) -> pa.RecordBatch:
    """Return a shard's distinct fingerprints, each with a local duplicate flag and a position checksum (``marks``).

    A checksum sums the weights of a window's positions; each weight is the previous one times ``_MARK_BASE``. Two
    windows' corpus-wide checksums have that same ratio if the second always follows the first and occurs nowhere else.
    """
    starts, fingerprints = _fingerprints(words, window, n_buckets)
    weights = mixed(np.array([shard + 1], np.uint64)) % (_MARK_PRIME - 1) + 1
    while len(weights) < len(words.ids):
        weights = np.concatenate(
            [
                weights,
                weights * pow(_MARK_BASE, len(weights), _MARK_PRIME) % _MARK_PRIME,
            ]
        )
    order = np.argsort(fingerprints)
    run_starts, counts = find_runs(fingerprints[order])
    distinct = fingerprints[order[run_starts]]
    checksums = np.add.reduceat(weights[starts[order]], run_starts) % _MARK_PRIME
    low_bits = distinct.astype(np.uint32)
    checksums = checksums.astype(np.uint32)
    packed = pack_by_address(
        distinct >> 32, prints=low_bits, marks=checksums, repeats=counts > 1
    )
    return pa.record_batch(packed | {"shard": np.full(len(packed["address"]), shard)})


def _find_repeated_fingerprints(bucket: pa.Table) -> pa.Table:
    """Return a bucket's duplicate fingerprints and their corpus-wide position checksums, grouped by shard."""
    fingerprints = unpack_array(bucket["prints"], np.uint32)
    order = np.argsort(fingerprints)
    run_starts, n_shards = find_runs(fingerprints[order])
    sums = (
        np.add.reduceat(
            unpack_array(bucket["marks"], np.uint32)[order], run_starts, dtype=np.uint64
        )
        % _MARK_PRIME
    )
    is_duplicate = (
        np.repeat(n_shards > 1, n_shards) | unpack_array(bucket["repeats"], bool)[order]
    )
    shard_ids = np.repeat(
        bucket["shard"].to_numpy(), pc.binary_length(bucket["repeats"]).to_numpy()
    )
    checksums = np.repeat(sums.astype(np.uint32), n_shards)[is_duplicate]
    packed = pack_by_address(
        shard_ids[order[is_duplicate]],
        prints=fingerprints[order[is_duplicate]],
        marks=checksums,
    )
    return pa.table(
        packed | {"bucket": pa.repeat(bucket["address"][0], len(packed["address"]))}
    )


def _split_passages(
    words: Words, duplicates: pa.Table, window: int, n_buckets: int
) -> pa.StringArray:
    """Group a shard's duplicate windows into passages, splitting where adjacent windows do not always co-occur."""
    starts, fingerprints = _fingerprints(words, window, n_buckets)
    low_bits = unpack_array(duplicates["prints"], np.uint32)
    checksums = unpack_array(duplicates["marks"], np.uint32)
    n_per_bucket = (
        pc.binary_length(duplicates["prints"]).to_numpy() // low_bits.itemsize
    )
    duplicate_fingerprints = (
        np.repeat(duplicates["bucket"].to_numpy().astype(np.uint64) << 32, n_per_bucket)
        | low_bits
    )
    indices = (
        pc.index_in(fingerprints, pa.array(duplicate_fingerprints))
        .fill_null(-1)
        .to_numpy()
    )
    starts = starts[indices >= 0]
    fingerprints = fingerprints[indices >= 0]
    checksums = checksums[indices[indices >= 0]].astype(np.uint64)

    is_boundary = fingerprints % _MEAN_PASSAGE_WINDOWS == 0
    is_boundary[1:] |= (np.diff(starts) != 1) | (
        checksums[1:] != checksums[:-1] * _MARK_BASE % _MARK_PRIME
    )
    run_starts, n_windows = find_runs(np.cumsum(is_boundary), words.owners[starts])
    lengths = n_windows + window - 1
    return words.spelled(concat_ranges(starts[run_starts], lengths), lengths)


def _remove_passages(shard: pa.Table, passages: pa.Table) -> pa.Table:
    docs = _unpack_shard(shard["docs"][0])
    words = Words.of(pa.concat_arrays([docs["text"], *passages["passage"].chunks]))
    is_removed = _mark_passage_words(words, len(docs))
    doc_indices = words.owners[: len(is_removed)]
    n_words = words.counts[: len(docs)]
    n_removed = np.bincount(doc_indices[is_removed], minlength=len(docs))
    run_starts, lengths = find_runs(is_removed, doc_indices)
    run_starts, lengths = (
        run_starts[is_removed[run_starts]],
        lengths[is_removed[run_starts]],
    )
    spans = to_struct_array(
        first_word=run_starts - words.offsets[doc_indices[run_starts]], n_words=lengths
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": n_words,
            "n_removed": n_removed,
            "removed": to_list_array(
                spans, np.bincount(doc_indices[run_starts], minlength=len(docs))
            ),
            "kept_text": words.spelled(
                np.flatnonzero(~is_removed), n_words - n_removed
            ),
        }
    )


def _mark_passage_words(words: Words, n_docs: int) -> np.ndarray:
    """Return a mask of the words in the first ``n_docs`` texts that are covered by a match of any remaining text."""
    symbols, width = _encode_as_symbols(words)
    n_words = words.offsets[n_docs]
    doc_symbols = symbols[: n_words * width]
    passage_offsets = (words.offsets[n_docs:] * width).tolist()
    is_covered = np.zeros(n_words, bool)
    for first, count in zip(
        *find_runs((words.offsets[n_docs:-1] - n_words) // _WORDS_PER_AUTOMATON)
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage_index in range(first, first + count):
            automaton.add_word(
                symbols[
                    passage_offsets[passage_index] : passage_offsets[passage_index + 1]
                ]
            )
        automaton.make_automaton()
        matches = (
            np.fromiter(
                chain.from_iterable(automaton.iter(doc_symbols)), np.int64
            ).reshape(-1, 2)
            // width
        )
        ends = matches[:, 0]
        starts = matches[:, 0] - matches[:, 1] + 1
        in_same_doc = words.owners[starts] == words.owners[ends]
        is_covered |= coverage_mask(starts[in_same_doc], ends[in_same_doc] + 1, n_words)
    return is_covered


def _encode_as_symbols(words: Words) -> tuple[str, int]:
    """Encode each word as a fixed-width character sequence, and return the encoded string and the width.

    A small alphabet limits the fan-out of automaton nodes. The first character of each word uses a separate range,
    so matches can only start at word boundaries.
    """
    shifts = np.arange(
        0, max(len(words.vocabulary).bit_length(), 1), _SYMBOL_BITS, dtype=np.int32
    )
    digits = (words.ids[:, None] >> shifts).astype(np.uint8) % (1 << _SYMBOL_BITS)
    digits[:, 0] += 1 << _SYMBOL_BITS
    return digits.tobytes().decode("ascii"), len(shifts)
