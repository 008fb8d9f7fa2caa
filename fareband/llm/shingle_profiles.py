"""Compress the shingle sets of a corpus into profiles for a similarity join.

All shingles are counted. Those that occur in only one set cannot contribute to an overlap and are dropped. Shingles
that occur in exactly the same sets, such as those of a quoted passage, are merged into one *token*, weighted by the
number of shingles. A set's *profile* is its size and its tokens, rarest first. Sets with the same profile are
interchangeable, so duplicates, and pages that differ only in text unique to them, need to be joined only once.

Shingles and sets are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.functions.values import total
from fareband.llm.arrays import (
    mixed,
    lengths_to_offsets,
    pack_by_address,
    find_runs,
    text_slices,
    unpack_array,
)
from fareband.llm.staging import (
    skew_aware_join,
    bucket_count,
    limit_text_batches,
    materialise,
)
from fareband.llm.words import LOWER_CASE, Words
from fareband.operators.sizing import Measured

_BATCH_BYTES = 2 * 1024**2
_SHINGLES_PER_BUCKET = 800_000
# Postings are larger than the texts. Above this many shingles, shuffle them in passes, freeing each before the next.
_SHINGLES_PER_TURN, _MOST_TURNS = 8_000_000, 3


class ProfiledCorpus(NamedTuple):
    """A corpus at document, set and profile granularity.

    ``members`` has the ``doc_id``, ``n_shingles`` and ``set_key`` of every row. ``sets`` has the ``n_copies``,
    ``first_id`` and ``profile`` of the sets that may have matches. ``profiles`` has each ``profile`` with its
    ``n_rows``, ``size`` and ``shared`` weight, and its ``tokens`` with their ``frequencies`` and ``weights``.
    """

    members: DataFrame
    sets: DataFrame
    profiles: Measured


def profile_sets(docs: DataFrame, n_words: int, percent: int) -> ProfiledCorpus:
    """Build the shingle set profiles of a corpus.

    The texts are scanned several times but never shuffled. Sets that share less than ``percent`` of their shingles
    get no profile.
    """
    limit_text_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    members = materialise(_assign_set_keys(texts, n_words)).frame
    n_shingles = members.agg(total("n_shingles")).first()[0]
    sets = _profiled_sets(
        members, _shared_tokens(texts, n_words, n_shingles), percent
    ).frame
    return ProfiledCorpus(members, sets, _distinct_profiles(sets))


def _shingle_sets(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' concatenated shingle sets, with each set's size and hash key. Equal sets share a key."""
    words = Words.of(texts, LOWER_CASE)
    n_windows = np.maximum(words.counts - n_words + 1, 0)
    short = np.flatnonzero((words.counts > 0) & (n_windows == 0))
    shingles = np.insert(
        words.windows(n_words)[1],
        lengths_to_offsets(n_windows)[short],
        words.sequence_hashes(short),
    )
    n_windows[short] = 1
    for doc_shingles in np.split(shingles, lengths_to_offsets(n_windows)[1:-1]):
        doc_shingles.sort()
    doc_idx = np.repeat(np.arange(len(texts), dtype=np.int32), n_windows)
    distinct_idx, _ = find_runs(doc_idx, shingles)
    shingles = shingles[distinct_idx]
    sizes = np.bincount(doc_idx[distinct_idx], minlength=len(texts))
    keys = np.zeros(len(texts), np.uint64)
    keys[sizes > 0] = mixed(
        np.add.reduceat(shingles, lengths_to_offsets(sizes)[:-1][sizes > 0])
    )
    return shingles, sizes, keys.view(np.int64)


def _assign_set_keys(texts: DataFrame, n_words: int) -> DataFrame:
    """Return ``(doc_id, n_shingles, set_key)`` for each document, with a null key for empty sets."""

    def compute_set_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], _BATCH_BYTES):
                _, sizes, keys = _shingle_sets(batch["text"][rows], n_words)
                set_keys = pa.array(keys, mask=sizes == 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "n_shingles": sizes,
                        "set_key": set_keys,
                    }
                )

    return texts.mapInArrow(
        compute_set_keys, "doc_id bigint, n_shingles bigint, set_key bigint"
    )


def _shared_tokens(texts: DataFrame, n_words: int, n_shingles: int) -> DataFrame:
    """Return ``(set_key, token, frequency, weight)`` for tokens in multiple sets. May contain duplicate rows."""
    n_turns = min(math.ceil(n_shingles / _SHINGLES_PER_TURN), _MOST_TURNS) or 1
    n_buckets = bucket_count(texts, n_shingles // n_turns, _SHINGLES_PER_BUCKET)
    token_dfs = (
        _tokens_of_turn(texts, n_words, n_buckets, turn, n_turns)
        for turn in range(n_turns)
    )
    if n_turns == 1:
        return next(token_dfs)
    all_tokens = reduce(
        DataFrame.union, (materialise(tokens.distinct()).frame for tokens in token_dfs)
    )
    return all_tokens.groupBy("set_key", "token", "frequency").agg(
        F.sum("weight").alias("weight")
    )


def _tokens_of_turn(
    texts: DataFrame, n_words: int, n_buckets: int, turn: int, n_turns: int
) -> DataFrame:
    """Return the shared tokens for one of ``n_turns`` passes, weighted by their shingle count in that pass.

    Each batch emits one posting per shingle, with a *holder*: the sum of the keys of the batch's sets that contain
    it. A bucket therefore receives at most one posting per shingle and batch, however frequent the shingle is. The
    mapping from holders to their member sets is shuffled along with the postings.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], _BATCH_BYTES):
                shingles, sizes, keys = _shingle_sets(batch["text"][rows], n_words)
                idx = np.flatnonzero(
                    (shingles >> 48).astype(np.uint16) % n_turns == turn
                )
                yield _postings(
                    shingles[idx],
                    np.diff(np.searchsorted(idx, lengths_to_offsets(sizes))),
                    keys,
                    n_buckets,
                )

    postings = texts.select("text").mapInArrow(
        emit_postings, "address bigint, holders binary, items binary, n_sets binary"
    )
    schema = "holder bigint, item bigint, frequency bigint, weight bigint"
    partial = postings.groupBy("address").applyInArrow(_merge_postings, schema)
    merged = materialise(
        partial.groupBy("holder", "item", "frequency").agg(
            F.sum("weight").alias("weight")
        )
    )
    is_membership = F.col("frequency") == 0
    memberships = merged.narrowed(
        merged.frame.filter(is_membership).select(
            "holder", F.col("item").alias("member")
        )
    )
    set_tokens = skew_aware_join(
        merged.frame.filter(~is_membership), memberships, ["holder"], "left"
    )
    set_key = F.coalesce("member", "holder")
    return set_tokens.select(
        set_key.alias("set_key"), F.col("item").alias("token"), "frequency", "weight"
    )


def _postings(
    shingles: np.ndarray, sizes: np.ndarray, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack ``(holder, shingle, set count)`` postings by bucket, plus ``(holder, set key, 0)`` for multi-set holders."""
    is_first_copy = np.zeros(len(keys), bool)
    is_first_copy[np.unique(keys, return_index=True)[1]] = True
    shingles = shingles[np.repeat(is_first_copy, sizes)]
    set_keys = np.repeat(keys, sizes * is_first_copy)

    order = np.argsort(shingles)
    starts, lengths = find_runs(shingles[order])
    key_sums = np.add.reduceat(set_keys[order], starts)
    # Preserve document order so that equal holders stay adjacent and compress well in the shuffle.
    holders = np.zeros_like(set_keys)
    n_sets = np.zeros(len(set_keys), np.uint16)
    holders[order[starts]], n_sets[order[starts]] = key_sums, lengths
    is_posting = n_sets > 0

    shared_idx = np.flatnonzero(lengths > 1)
    emit_members = np.zeros(len(starts), bool)
    emit_members[shared_idx[np.unique(key_sums[shared_idx], return_index=True)[1]]] = (
        True
    )
    group_keys = np.repeat(key_sums, lengths * emit_members)
    members = set_keys[order[np.repeat(emit_members, lengths)]]
    packed = pack_by_address(
        np.concatenate([shingles[is_posting], group_keys.view(np.uint64)])
        % np.uint64(n_buckets),
        holders=np.concatenate([holders[is_posting], group_keys]),
        items=np.concatenate([shingles[is_posting].view(np.int64), members]),
        n_sets=np.concatenate([n_sets[is_posting], np.zeros(len(members), np.uint16)]),
    )
    return pa.record_batch(packed)


def _merge_postings(bucket: pa.Table) -> pa.Table:
    """Aggregate a bucket's shared shingles into ``(holder, token, frequency, weight)`` rows.

    Membership rows pass through with frequency 0.
    """
    items = unpack_array(bucket["items"], np.int64)
    n_sets = unpack_array(bucket["n_sets"], np.uint16)
    # Most shingles have one posting for a single set. Filter those out first to keep the later arrays small.
    keep_mask = (n_sets != 1) | _is_repeated(items)
    items = items[keep_mask]
    n_sets = n_sets[keep_mask]
    holders = unpack_array(bucket["holders"], np.int64)[keep_mask]
    memberships = np.flatnonzero(n_sets == 0)
    postings = np.flatnonzero(n_sets)

    # Deduplicate postings: copies of a text in different batches emit the same holder, which must count only once.
    postings = postings[
        np.unique(items[postings] ^ holders[postings], return_index=True)[1]
    ]
    postings = postings[np.argsort(items[postings])]
    starts, lengths = find_runs(items[postings])
    frequencies = np.repeat(
        np.add.reduceat(n_sets[postings], starts, dtype=np.int64), lengths
    )
    tokens = np.repeat(np.add.reduceat(holders[postings], starts), lengths)

    is_shared = frequencies > 1
    columns = {
        "holder": np.concatenate([holders[postings[is_shared]], holders[memberships]]),
        "item": np.concatenate([tokens[is_shared], items[memberships]]),
        "frequency": np.concatenate(
            [frequencies[is_shared], np.zeros_like(memberships)]
        ),
    }
    counts = (
        pa.table(columns)
        .group_by(list(columns), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return counts.rename_columns({"count_all": "weight"})


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    duplicate_idx = np.flatnonzero(np.diff(values[order]) == 0)
    is_repeated = np.zeros(len(values), bool)
    is_repeated[order[duplicate_idx]] = is_repeated[order[duplicate_idx + 1]] = True
    return is_repeated


def _profiled_sets(members: DataFrame, tokens: DataFrame, percent: int) -> Measured:
    """Return the sets that may have matches: those with multiple rows or enough shared weight for a profile."""
    tokens = tokens.select(
        "set_key", F.struct("frequency", "token", "weight").alias("entry")
    )
    combined = members.filter(F.col("set_key").isNotNull()).unionByName(
        tokens, allowMissingColumns=True
    )
    sets = combined.groupBy("set_key").agg(
        F.max("n_shingles").alias("size"),
        F.count("n_shingles").alias("n_copies"),
        F.min("doc_id").alias("first_id"),
        F.sort_array(F.collect_set("entry")).alias("entries"),
    )
    sets = sets.withColumn(
        "shared",
        F.aggregate("entries.weight", F.lit(0).cast("bigint"), lambda acc, x: acc + x),
    )
    has_profile = 100 * F.col("shared") >= percent * F.col("size")
    profiled = sets.filter(has_profile | (F.col("n_copies") > 1)).withColumns(
        {
            "profile": F.when(has_profile, F.xxhash64("size", "entries.token")),
            "tokens": F.col("entries.token"),
            "frequencies": F.col("entries.frequency"),
            "weights": F.col("entries.weight").cast("array<int>"),
        }
    )
    return materialise(profiled.drop("entries"))


def _distinct_profiles(sets: DataFrame) -> Measured:
    profile_cols = [
        F.first(name).alias(name)
        for name in ("size", "shared", "tokens", "frequencies", "weights")
    ]
    profiles = sets.filter(F.col("profile").isNotNull()).groupBy("profile")
    return materialise(profiles.agg(F.sum("n_copies").alias("n_rows"), *profile_cols))
