"""Spark expressions for word-level edit similarity and pigeonhole (prefix filter) blocking keys.

Each line is split into word trigrams, padded with boundary tokens. One edit affects at most three of them. All lines
sort their n-grams in the same global order and keep a prefix as *keys*: a few more than the allowed edits for their
length can affect. The first n-grams that survive the edits between two lines are then keys of both. This holds for any
order, but putting rare n-grams first reduces false positives. Low similarity thresholds require shorter n-grams.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.functions.values import array_literal

# Key layout, from high to low bits: word frequency level, n-gram hash, position in the line.
_POSITION_BITS, _HASH_BITS = 10, 45
_LEVEL_SHIFT = _HASH_BITS + _POSITION_BITS
# Larger positions are clamped to this value, which can only reduce the distance between them.
_MAX_POSITION = (1 << _POSITION_BITS) - 1
_WORD_HASH_MASK = ((1 << _HASH_BITS - 2) - 1) << _POSITION_BITS
_N_SLOTS = 1 << 18
_MAX_EXTRA_KEYS = 4
# An n-gram is frequent if it is a key of at least this many sampled lines. The most frequent ones are ranked later.
_PHRASE_FROM, _MOST_PHRASES = 3, 16_384
_MAX_GRAM_WIDTH = 3
# The sum of an n-gram's word levels must fit below the key's sign bit.
_MAX_LEVEL = 255 // _MAX_GRAM_WIDTH

# The code points that have four hexadecimal digits and lie below the surrogate range.
_FIRST_SYMBOL = 0x1000
_N_SYMBOLS = 0xD800 - 0x1000
# Sort key layout for single words, from high to low bits: count, occurrence index in the line, symbol.
_COUNT_SHIFT, _SYMBOL_BITS = 32, 16
_MAX_COUNT = 2**31 - 1
# Larger occurrence indices are clamped to this value, so they share a join key.
_MAX_REPEAT = 32
# Edit distance takes quadratic time, so cheaper checks run first for strings longer than this.
_CHUNK_LENGTH = 1000


@dataclass(frozen=True)
class GramOrder:
    """Global n-gram ordering, stored as log-scale word frequency *levels* in a fixed-size array indexed by hash.

    An n-gram's level is the sum of its word levels. If the words co-occur more often than by chance, the level of the
    rarest one is increased to compensate.
    """

    word_levels: Column
    end_level: int


def fit_gram_order(lines: DataFrame, similarity_pct: int) -> GramOrder:
    """Fit the n-gram ordering on a materialized sample of lines with ``words``, ``n_words`` and ``form`` columns."""
    counts = _word_counts(lines)
    levels = list(map(_frequency_level, counts))
    # Boundary tokens occur in every line, so they get the level of the most frequent word.
    order = GramOrder(array_literal(levels, "array<bigint>"), max(levels))
    if _gram_width(similarity_pct) == 1:
        return order

    adjusted_levels = levels.copy()
    n_words = sum(counts)
    for *slots, count in _frequent_grams(lines, order, similarity_pct).collect():
        rarest, *others = sorted(
            slots, key=lambda slot: math.inf if slot is None else levels[slot]
        )
        other_levels_sum = sum(
            order.end_level if slot is None else levels[slot] for slot in others
        )
        adjusted_levels[rarest] = max(
            adjusted_levels[rarest],
            min(
                _frequency_level(count * n_words ** len(others)) - other_levels_sum,
                _MAX_LEVEL,
            ),
        )
    return GramOrder(array_literal(adjusted_levels, "array<bigint>"), order.end_level)


def _word_counts(lines: DataFrame) -> list[int]:
    """Count the ``words`` in each hash slot."""
    slot_counts = (
        lines.select(F.explode_outer("words").alias("word"))
        .groupBy(_slot(F.col("word")).alias("slot"))
        .count()
    )
    collected = slot_counts.toArrow().to_pydict()
    counts = [0] * _N_SLOTS
    for slot, count in zip(collected["slot"], collected["count"]):
        counts[slot] = count
    return counts


def _frequent_grams(
    lines: DataFrame, order: GramOrder, similarity_pct: int
) -> DataFrame:
    """Return ``(*slots, count)`` for the n-grams that are keys of the most forms. Boundary tokens have null slots."""
    keyed = with_pigeonhole_keys(
        lines.withColumn("line", F.col("words")), order, similarity_pct
    )
    position = position_of(F.col("key")).cast("int")
    keys = keyed.select("form", "line", F.explode_outer("keys").alias("key")).filter(
        position < _MAX_POSITION
    )
    words = {
        f"slot_{offset}": F.get("line", position - offset)
        for offset in range(_gram_width(similarity_pct))
    }
    slots = (
        F.when(word.isNotNull(), _slot(word)).alias(name)
        for name, word in words.items()
    )
    gram_counts = (
        keys.select("form", *slots)
        .distinct()
        .groupBy(*words)
        .count()
        .filter(F.col("count") >= _PHRASE_FROM)
    )
    return gram_counts.orderBy(F.desc("count"), *words).limit(_MOST_PHRASES)


def with_pigeonhole_keys(
    lines: DataFrame, order: GramOrder, similarity_pct: int
) -> DataFrame:
    """Replace the ``words`` array, of length ``n_words``, with an array of blocking ``keys``.

    Spark evaluates higher-order functions without codegen, so the per-word lambdas are kept few and short.
    """
    passthrough_cols = lines.drop("words").columns
    n_words = F.col("n_words")
    width = _gram_width(similarity_pct)
    # An n-gram that extends past the boundary token contains only one word, so it sorts last.
    padding = [
        F.lit(level << _LEVEL_SHIFT).cast("bigint")
        for level in (order.end_level, _MAX_LEVEL)
    ][: width - 1]

    def encode_word(word: Column) -> Column:
        level = F.shiftleft(F.get(order.word_levels, _slot(word)), _LEVEL_SHIFT)
        return level.bitwiseOR(F.xxhash64(word).bitwiseAND(_WORD_HASH_MASK))

    def encode_gram(word: Column, position: Column) -> Column:
        # Add the first word's hash twice so that an n-gram differs from its rotations.
        gram_code = sum(
            (F.get(name, position) for name in shifted_codes),
            word + word.bitwiseAND(_WORD_HASH_MASK),
        )
        # The value is never null, but Spark only sorts primitives instead of boxed objects if it is non-nullable.
        return F.coalesce(gram_code, F.lit(0))

    n_grams = n_words + width - 1
    shifted_codes = {
        f"codes_{offset}": F.slice("codes", 1 + offset, n_grams)
        for offset in range(1, width)
    }
    codes = F.concat(
        F.array(*reversed(padding)),
        F.transform("words", encode_word),
        F.array(*padding),
    )
    encoded_df = lines.select(*passthrough_cols, codes.alias("codes")).withColumns(
        shifted_codes
    )
    first_codes = F.slice("codes", 1, n_grams)
    unclamped_keys = F.transform(
        first_codes, lambda word, pos: encode_gram(word, pos).bitwiseOR(pos)
    )
    clamped_keys = F.transform(
        first_codes,
        lambda word, pos: encode_gram(word, pos).bitwiseOR(
            F.least(pos, F.lit(_MAX_POSITION))
        ),
    )
    is_long = n_words > _MAX_POSITION
    # Matching a longer line allows more edits, but enough of them are insertions that no more n-grams are affected.
    n_keys = allowed_edits(
        width * n_words, width * n_words, similarity_pct
    ) + _n_extra_keys(n_words)
    keys = F.slice(
        F.sort_array(F.when(is_long, clamped_keys).otherwise(unclamped_keys)), 1, n_keys
    )
    keys_with_capped_duplicates = F.filter(
        "keys",
        lambda key, index: ~key.eqNullSafe(F.get("keys", index - _MAX_EXTRA_KEYS)),
    )
    keyed = encoded_df.select(*passthrough_cols, keys.alias("keys"))
    return keyed.withColumn(
        "keys", F.when(is_long, keys_with_capped_duplicates).otherwise(F.col("keys"))
    )


def extract_gram(key: Column) -> Column:
    return F.shiftright(key, _POSITION_BITS)


def position_of(key: Column) -> Column:
    return key.bitwiseAND(_MAX_POSITION)


def can_align(
    position: Column,
    other_position: Column,
    length: Column,
    other_length: Column,
    similarity_pct: int,
) -> Column:
    """Check whether the allowed edits cover the length differences before and after a shared n-gram."""
    shift = position - other_position
    min_edits = F.abs(shift) + F.abs(length - other_length - shift)
    return 100 * min_edits <= F.greatest(length, other_length).cast("bigint") * (
        100 - similarity_pct
    )


def min_shared_keys(
    length: Column, other_length: Column, similarity_pct: int
) -> Column:
    """Return the number of alignable keys that two similar lines of these lengths are guaranteed to share."""
    width = _gram_width(similarity_pct)
    n_intact_grams = (
        F.greatest(length, other_length)
        + width
        - 1
        - width * allowed_edits(length, other_length, similarity_pct)
    )
    return F.least(n_intact_grams, _n_extra_keys(F.least(length, other_length)))


def word_symbols(words: Column) -> Column:
    """Hash each word to a single character so that ``levenshtein`` counts word-level edits."""
    code_points = F.transform(
        words,
        lambda word: F.hex(F.pmod(F.xxhash64(word), F.lit(_N_SYMBOLS)) + _FIRST_SYMBOL),
    )
    return F.decode(F.unhex(F.array_join(code_points, "")), "UTF-16BE")


def rarest_words(
    symbols_df: DataFrame, is_sampled: Column, similarity_pct: int
) -> DataFrame:
    """Explode ``symbols`` into ``(rank, word)`` rows for each line's rarest words, one more than its allowed edits.

    Each occurrence of a word is a distinct token, so anything a line adds to a common passage is rarer than
    that passage. Frequencies are estimated from the sampled lines.
    """
    passthrough_cols = symbols_df.drop("symbols").columns
    n_words = F.col("n_words")
    sample_counts = _word_counts(_with_numbered_words(symbols_df.filter(is_sampled)))
    counts = array_literal(
        [min(count, _MAX_COUNT) << _COUNT_SHIFT for count in sample_counts],
        "array<bigint>",
    )
    keys = F.transform("words", lambda word: F.get(counts, _slot(word)) + word)
    rarest = F.slice(
        F.sort_array(keys), 1, allowed_edits(n_words, n_words, similarity_pct) + 1
    )
    ranked = _with_numbered_words(symbols_df).select(
        *passthrough_cols, F.posexplode_outer(rarest).alias("rank", "key")
    )
    symbol = F.col("key").bitwiseAND((1 << _SYMBOL_BITS) - 1)
    occurrence = F.shiftright(
        F.pmod(symbol - F.col("key"), F.lit(1 << _COUNT_SHIFT)), _SYMBOL_BITS
    )
    return ranked.select(
        *passthrough_cols,
        "rank",
        F.xxhash64(symbol, F.least(occurrence, F.lit(_MAX_REPEAT))).alias("word"),
    )


def _with_numbered_words(symbols_df: DataFrame) -> DataFrame:
    """Add ``words``: the code points of ``symbols``, decremented by a fixed step per repeat to make them unique."""
    step = F.lit(-1 << _SYMBOL_BITS).cast("bigint")

    def is_boundary(index: Column) -> Column:
        return ~F.get("codes", index).eqNullSafe(F.get("codes", index - 1))

    def encode_occurrences(start: Column, run_index: Column) -> Column:
        code = F.get("codes", start).cast("bigint")
        return F.sequence(
            code, code + step * (F.get("starts", run_index + 1) - start - 1), step
        )

    encoded_df = symbols_df.withColumn(
        "codes", F.sort_array(F.transform(F.split("symbols", ""), F.ascii))
    )
    runs = encoded_df.withColumn(
        "starts", F.filter(F.sequence(F.lit(0), F.size("codes")), is_boundary)
    )
    return runs.withColumn(
        "words",
        F.flatten(
            F.transform(F.slice("starts", 1, F.size("starts") - 1), encode_occurrences)
        ),
    )


def allowed_edits(length: Column, other_length: Column, similarity_pct: int) -> Column:
    return F.floor(
        F.greatest(length, other_length).cast("bigint") * (100 - similarity_pct) / 100
    ).cast("int")


def length_band(length: Column, similarity_pct: int) -> Column:
    """Bucket lengths on a log scale, such that the allowed edits span two adjacent buckets."""
    return F.floor(2 * F.log(100 / similarity_pct, length))


def is_edit_similar(left: Column, right: Column, similarity_pct: int) -> Column:
    """Check whether the edit distance is at most ``100 - similarity_pct`` percent of the longer string's length."""
    max_edits = allowed_edits(F.length(left), F.length(right), similarity_pct)
    # Each character missing from the other string costs an edit, which rejects unrelated strings in linear time.
    n_missing = F.size(F.array_except(F.split(left, ""), F.split(right, "")))
    return (
        F.when(F.abs(F.length(left) - F.length(right)) > max_edits, False)
        .when(left.startswith(right) | right.startswith(left), True)
        .when(n_missing > max_edits, False)
        .when(
            F.length(left) <= _CHUNK_LENGTH, _is_within_distance(left, right, max_edits)
        )
        .otherwise(
            F.exists(
                _strip_common_affixes(left, right),
                lambda pair: _is_within_distance_chunked(
                    pair["one"], pair["other"], max_edits
                ),
            )
        )
    )


def _is_within_distance(left: Column, right: Column, max_edits: Column) -> Column:
    return F.call_function("levenshtein", left, right, max_edits) >= 0


def _is_within_distance_chunked(
    left: Column, right: Column, max_edits: Column
) -> Column:
    """Check a linear-time, chunked upper bound first; compute the exact distance only if it exceeds ``max_edits``."""

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        return acc + F.levenshtein(
            F.substring(left, start, _CHUNK_LENGTH),
            F.substring(right, start, _CHUNK_LENGTH),
        )

    starts = F.sequence(
        F.lit(1),
        F.greatest(F.length(left), F.length(right), F.lit(1)),
        F.lit(_CHUNK_LENGTH),
    )
    return F.when(
        F.aggregate(starts, F.lit(0), add_chunk_distance) <= max_edits, True
    ).otherwise(_is_within_distance(left, right, max_edits))


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Return ``[(one, other)]``, reversed and without the common prefix and suffix. The edit distance is unchanged."""

    def strip_common_prefix(pair: Column) -> Column:
        matches = F.zip_with(
            F.split(pair["one"], ""),
            F.split(pair["other"], ""),
            lambda a, b: a.eqNullSafe(b),
        )
        start = F.array_position(F.array_append(matches, False), False).cast("int")
        return F.struct(
            *(F.substr(pair[name], start).alias(name) for name in ("one", "other"))
        )

    def reverse_strings(pair: Column) -> Column:
        return F.struct(
            *(F.reverse(pair[name]).alias(name) for name in ("one", "other"))
        )

    # Wrap the pair in a single-element array so that each step is evaluated only once.
    return reduce(
        F.transform,
        (strip_common_prefix, reverse_strings, strip_common_prefix),
        F.array(F.struct(left.alias("one"), right.alias("other"))),
    )


def _gram_width(similarity_pct: int) -> int:
    """Return an n-gram width that similar lines are guaranteed to share. Wider n-grams give fewer false positives."""
    return min(100 // max(100 - similarity_pct, 1), _MAX_GRAM_WIDTH)


def _n_extra_keys(length: Column) -> Column:
    """Return the number of keys beyond those that edits can affect. Short lines have few rare n-grams, so get fewer."""
    return F.least(2 + F.shiftright(length, 4), F.lit(_MAX_EXTRA_KEYS))


def _frequency_level(count: int) -> int:
    return math.ceil(2 * math.log2(count + 1))


def _slot(word: Column) -> Column:
    return F.hash(word).bitwiseAND(_N_SLOTS - 1)
