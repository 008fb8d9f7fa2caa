"""Exact and near-duplicate line removal for a corpus, using only DataFrame operations.

1. Each line is normalised and identified by its *form*, a 64-bit hash of its words. All later steps search distinct
   forms, so a frequent line is a single row.
2. Each form is assigned to *buckets* by its pigeonhole keys, its rarest word n-grams. The number of keys grows with
   the edit distance allowed for its length, so similar forms always share some. Forms that share enough keys are
   compared, unless both have already matched the same third form.
3. In a hot bucket, each form is compared with a single *leader*. Buckets with the same leader are merged into one
   *block* (the ``crowd`` column), so a near-duplicate lands in a few blocks rather than one per key. Only *outliers*,
   the forms still outside the block's largest group, are compared with the rest, so the cost of a block of similar
   lines is linear in its size. Blocks with many outliers are first split by rare words, which loses no matches, and
   assigned new leaders.
4. Verified pairs are grouped into connected components, and only the first occurrence in each group is kept.

Rare words and hot buckets are identified by sampling. The samples affect performance, never the result.
Texts are shuffled only if the lists of lines to fetch or remove are too large to broadcast.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.llm.components import connected_components
from fareband.llm.staging import (
    skew_aware_join,
    bucket_count,
    with_broadcast_overhead,
    rename_columns,
    select_once,
    checkpoint_frame,
    materialise,
)
from fareband.llm.word_edits import (
    allowed_edits,
    can_align,
    extract_gram,
    fit_gram_order,
    is_edit_similar,
    min_shared_keys,
    length_band,
    position_of,
    rarest_words,
    with_pigeonhole_keys,
    word_symbols,
)
from fareband.operators.sizing import FIELD_BYTES, Measured, task_row_limit

_DOC_KEY = ("doc", "text_hash")
_LINE_KEY = (*_DOC_KEY, "line_no")
_MAX_ID = 2**63 - 1
_MEMBER_COLUMNS = ("form", "group", "n_words", "n")
# Word frequencies are estimated from a 1-in-N sample of documents or block members.
_COUNT_WORDS_IN_EVERY = 16
# Small blocks are sampled at a higher rate, since less symbol data than this cannot reliably identify rare words.
_MIN_SAMPLE_BYTES = 512 * 1024
# Keys are counted on a 1-in-N sample of forms; a bucket is hot once its sampled count reaches the threshold.
_COUNT_KEYS_IN_EVERY, _CROWDED_FROM = 64, 8
# Large key sets are self-joined in several passes to limit the size of the shuffle files at any one time.
_BYTES_PER_TURN, _MOST_TURNS = 64 * 1024**2, 6
# Above this many outliers, splitting a block is cheaper than comparing them all.
_OUTLIER_THRESHOLD = 30
# Word separators within a line, other than the plain space.
_OTHER_SPACES = "\t\v\f\r\xa0"


@dataclass(frozen=True)
class LineSimilarity:
    """Near-duplicate threshold: two lines match if their word-level edit similarity is at least ``percent``."""

    percent: int = 80

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100.")


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add the columns ``n_lines`` and ``removed_lines``.

    ``docs`` needs an integer ``doc_id`` and a ``text``, which is split on line feeds. Lines are duplicates if they
    are equal ignoring case, punctuation and spacing, or are transitively connected by similar lines. The occurrence
    with the smallest ``doc_id`` and line number is kept unchanged. ``removed_lines`` lists the zero-based line
    numbers of the others, and ``n_lines`` is the line count before removal.

    Lines containing only punctuation and whitespace are always kept. A null text stays null and has no lines; a text
    that loses all its lines becomes empty. Lines are compared in full, regardless of length. Null ids sort last and
    ties on id are broken by text hash; rows equal in both are treated as one document and get the same result.
    Other columns pass through unless an output column has the same name. Empty input returns no rows.
    """
    deduped = _remove_duplicate_lines(docs, similarity)
    row = F.col("row")
    for name in ("text", "n_lines", "removed_lines"):
        row = row.withField(name, F.col(name))
    return deduped.select(row.alias("row")).select("row.*")


def drop_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate as in ``dedup_lines``, but add no columns and drop documents that deduplication leaves blank."""
    retained = _remove_duplicate_lines(docs, similarity).filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return retained.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def normalised_words(line: Column) -> Column:
    """Split a line into lowercase words with punctuation removed."""
    # A byte search is much cheaper than decoding the line for a regex, and most lines contain only plain spaces.
    has_other_spaces = reduce(or_, map(line.contains, _OTHER_SPACES))
    cleaned = F.when(
        has_other_spaces, F.regexp_replace(line, f"[{_OTHER_SPACES}]", " ")
    ).otherwise(line)
    return F.array_remove(
        F.split(F.regexp_replace(F.lower(cleaned), r"\p{P}", ""), " "), ""
    )


def _remove_duplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``(row, text, n_lines, removed_lines)``, where ``row`` is the input row as a struct."""
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("row"),
    )
    texts = rows.select(*_DOC_KEY, "row.text")
    sample = _tokenise_lines(
        texts.filter(F.col("text_hash") % _COUNT_WORDS_IN_EVERY == 0)
    )
    gram_order = fit_gram_order(
        checkpoint_frame(sample.drop(*_LINE_KEY)), similarity.percent
    )
    occurrences = materialise(
        with_pigeonhole_keys(_tokenise_lines(texts), gram_order, similarity.percent)
    )
    line_key_aggs = [F.first(name).alias(name) for name in _LINE_KEY]
    forms = materialise(
        occurrences.frame.groupBy("form").agg(F.count("*").alias("n"), *line_key_aggs)
    ).frame
    similar_groups = _group_similar_forms(
        texts, forms, _entries(occurrences, forms, similarity), similarity
    )
    removals = _find_lines_to_remove(occurrences.frame, forms, similar_groups)

    with_lines = skew_aware_join(rows, removals, _DOC_KEY, "left").withColumn(
        "lines", F.split("row.text", "\n")
    )
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    deduped_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return select_once(
        with_lines,
        "row",
        F.when(F.col("removed_lines").isNull(), F.col("row.text"))
        .otherwise(deduped_text)
        .alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
    )


def _tokenise_lines(texts: DataFrame) -> DataFrame:
    """Return ``(*_LINE_KEY, words, form, n_words)`` for each line with at least one word."""
    lines = select_once(texts, "*").select(
        *_DOC_KEY, F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.select(*_LINE_KEY, normalised_words(F.col("line")).alias("words"))
    lines = select_once(
        lines, "*", F.xxhash64("words").alias("form"), F.size("words").alias("n_words")
    )
    return lines.filter(F.col("n_words") > 0)


def _entries(
    occurrences: Measured, forms: DataFrame, similarity: LineSimilarity
) -> Measured:
    """Return one ``(form, n_words, n, keys)`` row per form that is long enough to have a near-duplicate."""
    allows_edits = (
        allowed_edits(F.col("n_words"), F.col("n_words") + 1, similarity.percent) > 0
    )
    eligible = occurrences.frame.filter(allows_edits).select("form", "n_words", "keys")
    duplicate_forms = materialise(forms.filter(F.col("n") > 1).select("form", "n"))
    singletons = skew_aware_join(
        eligible, duplicate_forms, ["form"], "left_anti"
    ).withColumn("n", F.lit(1))
    deduped = materialise(
        skew_aware_join(eligible, duplicate_forms, ["form"]).dropDuplicates(["form"])
    ).frame
    return occurrences.narrowed(singletons.unionByName(deduped))


def _assign_buckets(entries: DataFrame) -> DataFrame:
    """Explode ``keys`` into one ``(form, n_words, n, key, bucket)`` row per key."""
    return (
        entries.withColumn("key", F.explode("keys"))
        .withColumn("bucket", extract_gram(F.col("key")))
        .drop("keys")
    )


def _group_similar_forms(
    texts: DataFrame, forms: DataFrame, entries: Measured, similarity: LineSimilarity
) -> DataFrame:
    """Return ``(form, group)`` for the forms that have a near-duplicate."""
    sampled_keys = _assign_buckets(
        entries.frame.filter(F.col("form") % _COUNT_KEYS_IN_EVERY == 0)
    )
    bucket_stats = sampled_keys.groupBy("bucket").agg(
        F.count("*").alias("n_keys"), F.min("form").alias("leader")
    )
    hot_buckets = materialise(
        bucket_stats.filter(F.col("n_keys") >= _CROWDED_FROM).select("bucket", "leader")
    )
    pairs = _pairs_outside_hot_buckets(entries, hot_buckets, similarity)
    members = materialise(_hot_bucket_members(entries.frame, hot_buckets))
    pairs = pairs.union(members.frame.select("form", "crowd"))
    candidate_forms = pairs.select(
        F.explode(F.array("form", "other_form")).alias("form")
    )
    matcher = _Judge(
        _fetch_form_symbols(texts, forms.join(candidate_forms.distinct(), "form")),
        similarity,
    )

    groups = matcher.groups_of_forms(pairs.filter(F.col("form") != F.col("other_form")))
    if not members.n_bytes:
        return groups.frame
    grouped = _remap_groups(
        members.frame.withColumns({"group": F.col("form"), "n_left": F.col("n_words")}),
        groups,
    )
    return reduce(
        _merge_groups,
        _findings_in_crowds(_with_outlier_counts(grouped), matcher),
        groups,
    ).frame


def _hot_bucket_members(entries: DataFrame, hot_buckets: Measured) -> DataFrame:
    """Return ``(crowd, form, n_words, n)`` once per block a form has keys in. ``crowd`` is the leader's form."""
    keys = entries.select("*", F.posexplode("keys").alias("key_no", "key")).withColumn(
        "bucket", extract_gram(F.col("key"))
    )
    # Keys are sorted, so the keys of an n-gram that repeats within the line are adjacent.
    deduped_keys = keys.filter(
        ~F.col("bucket").eqNullSafe(extract_gram(F.get("keys", F.col("key_no") - 1)))
    )
    matched = skew_aware_join(
        deduped_keys.select("bucket", "form", "n_words", "n"), hot_buckets, ["bucket"]
    )
    return matched.select(
        F.col("leader").alias("crowd"), "form", "n_words", "n"
    ).distinct()


def _pairs_outside_hot_buckets(
    entries: Measured, hot_buckets: Measured, similarity: LineSimilarity
) -> DataFrame:
    """Return candidate pairs ``(form, other_form)``, larger first, that share enough keys outside hot buckets."""
    keys = (F.col("key"), F.col("other_key"))
    lengths = (F.col("n_words"), F.col("other_n_words"))
    percent = similarity.percent
    shares_gram = (extract_gram(keys[0]) == extract_gram(keys[1])) & (
        F.col("form") > F.col("other_form")
    )
    is_candidate = can_align(*map(position_of, keys), *lengths, percent) & (
        allowed_edits(*lengths, percent) > 0
    )
    n_needed = min_shared_keys(*lengths, percent)
    pair_columns = ("form", "other_form", "n_needed")
    n_passes = (
        1
        if entries.is_small
        else min(1 + math.ceil(entries.n_bytes / _BYTES_PER_TURN), _MOST_TURNS)
    )
    # Each task holds its keys in a hash table, so scale the partition count with the number of keys.
    max_keys_per_pass = entries.n_bytes // (FIELD_BYTES * n_passes)
    n_partitions = bucket_count(
        entries.frame, max_keys_per_pass, task_row_limit(entries.frame.sparkSession)
    )

    def count_shared_keys(pass_no: int) -> DataFrame:
        pass_keys = _assign_buckets(entries.frame).filter(
            F.col("bucket") % n_passes == pass_no
        )
        non_hot_keys = skew_aware_join(
            pass_keys, hot_buckets, ["bucket"], "left_anti"
        ).select("key", "form", "n_words")
        # Repartition before renaming one side so that Spark reuses the shuffle for both sides of the self-join.
        left = non_hot_keys.repartition(n_partitions, extract_gram(keys[0]))
        right = left.toDF(*(f"other_{name}" for name in left.columns)).hint(
            "shuffle_hash"
        )
        joined = left.join(right, shares_gram & is_candidate)
        return joined.withColumn("n_needed", n_needed).groupBy(*pair_columns).count()

    partial_counts = (
        [materialise(count_shared_keys(i)).frame for i in range(n_passes)]
        if n_passes > 1
        else [count_shared_keys(0)]
    )
    total_counts = (
        reduce(DataFrame.union, partial_counts)
        .groupBy(*pair_columns)
        .agg(F.sum("count").alias("n"))
    )
    return materialise(
        total_counts.filter(F.col("n") >= F.col("n_needed")).select(
            "form", "other_form"
        )
    ).frame


def _findings_in_crowds(unresolved: Measured, matcher: "_Judge") -> list[Measured]:
    """Return the group merges found in blocks with outliers, in the order they must be applied."""
    if not unresolved.n_bytes:
        return []
    matcher, merges = matcher.only_for(unresolved), []
    is_outlier = F.col("group") != F.col("largest")
    needs_split = F.col("n_strays") > _OUTLIER_THRESHOLD
    if not (blocks_to_split := unresolved.frame.filter(needs_split)).isEmpty():
        split_blocks = _split_by_rare_words(blocks_to_split, matcher)
        merges.append(_group_by_leader(split_blocks, matcher))
        unsplit_blocks = unresolved.frame.filter(~needs_split).select(
            *split_blocks.columns
        )
        unresolved = _with_outlier_counts(
            materialise(
                _remap_groups(unsplit_blocks.union(split_blocks), merges[0])
            ).frame
        )
    outliers = _with_other_prefix(
        unresolved.narrowed(unresolved.frame.filter(is_outlier)), "crowd"
    )
    pairs = skew_aware_join(unresolved.frame, outliers, ["crowd"]).filter(
        ~is_outlier | (F.col("group") < F.col("other_group"))
    )
    # Positional filter: similar lines pair up on their rarest shared word, where n_left still covers all shared words.
    lengths = F.col("n_words"), F.col("other_n_words")
    min_overlap = F.greatest(*lengths) - allowed_edits(
        *lengths, matcher.likeness.percent
    )
    return [
        *merges,
        matcher.groups_from(
            pairs.filter(F.least("n_left", "other_n_left") >= min_overlap)
        ),
    ]


@dataclass(frozen=True)
class _Judge:
    """Verifies candidate pairs by edit similarity, using the ``symbols`` of each ``form``."""

    spellings: Measured
    likeness: LineSimilarity

    def only_for(self, members: Measured) -> "_Judge":
        """Return a matcher restricted to the forms in ``members``, to avoid transferring unused symbols in joins."""
        forms = members.narrowed(members.frame.select("form").distinct())
        return _Judge(
            with_broadcast_overhead(
                materialise(skew_aware_join(self.spellings.frame, forms, ["form"]))
            ),
            self.likeness,
        )

    def groups_of_forms(self, pairs: DataFrame) -> Measured:
        """Verify ``(form, other_form)`` candidate pairs and return ``(form, group)`` for the matches.

        Each form is first compared with its smallest candidate. Two forms that match the same one need not be
        compared with each other, which skips most comparisons among near-duplicates.
        """
        first_pairs = self._spelled(
            pairs.groupBy("form").agg(F.min("other_form").alias("other_form"))
        )
        group = F.when(self._are_alike, F.col("other_form")).alias("group")
        first_results = materialise(
            first_pairs.select("form", F.col("other_form").alias("first"), group)
        )
        first_matches = first_results.narrowed(
            first_results.frame.select("form", "group").dropna()
        )
        pairs = skew_aware_join(pairs, first_results, ["form"]).filter(
            F.col("other_form") != F.col("first")
        )
        pairs = skew_aware_join(
            pairs,
            rename_columns(first_matches, form="other_form", group="other_group"),
            ["other_form"],
            "left",
        )
        already_connected = (
            F.col("group")
            .isin(F.col("other_form"), F.col("other_group"))
            .eqNullSafe(True)
        )
        remaining_pairs = materialise(
            pairs.filter(~already_connected).select("form", "other_form")
        ).frame
        return _groups_from_links(
            self._alike(remaining_pairs)
            .select("form", "other_form")
            .union(first_matches.frame)
        )

    def groups_from(self, pairs: DataFrame) -> Measured:
        """Return a ``(form, group)`` mapping that merges the groups of matching pairs, filtering by length first."""
        lengths = F.col("n_words"), F.col("other_n_words")
        min_edits = F.greatest(F.abs(lengths[0] - lengths[1]), F.lit(1))
        groups_differ = F.col("group") != F.col("other_group")
        candidates = pairs.filter(
            groups_differ
            & (min_edits <= allowed_edits(*lengths, self.likeness.percent))
        )
        distinct_pairs = materialise(
            candidates.select("form", "other_form", "group", "other_group").distinct()
        ).frame
        return _groups_from_links(
            self._alike(distinct_pairs).select("group", "other_group")
        )

    def _alike(self, pairs: DataFrame) -> DataFrame:
        return self._spelled(pairs).filter(self._are_alike)

    def _spelled(self, pairs: DataFrame) -> DataFrame:
        other_symbols = rename_columns(
            self.spellings, form="other_form", symbols="other_symbols"
        )
        return skew_aware_join(
            skew_aware_join(pairs, self.spellings, ["form"]),
            other_symbols,
            ["other_form"],
        )

    @property
    def _are_alike(self) -> Column:
        return is_edit_similar(
            F.col("symbols"), F.col("other_symbols"), self.likeness.percent
        )


def _groups_from_links(edges: DataFrame) -> Measured:
    return materialise(connected_components(edges.toDF("a", "b")).toDF("form", "group"))


def _group_by_leader(members: DataFrame, matcher: _Judge) -> Measured:
    """Group members by comparing each with its leader, the most frequent form in its block and length band.

    Leaders of adjacent bands are also compared, so gradually lengthening lines connect without an all-pairs join.
    """
    banded = members.select(
        "crowd",
        length_band(F.col("n_words"), matcher.likeness.percent).alias("band"),
        *_MEMBER_COLUMNS,
    )
    most_frequent = F.max_by(F.struct(*_MEMBER_COLUMNS), F.struct("n", "form")).alias(
        "leader"
    )
    leaders = (
        banded.groupBy("crowd", "band")
        .agg(most_frequent)
        .select("crowd", "band", "leader.*")
    )
    leaders = with_broadcast_overhead(materialise(leaders))
    candidates = banded.unionByName(leaders.frame.withColumn("band", F.col("band") + 1))
    return matcher.groups_from(
        skew_aware_join(
            candidates, _with_other_prefix(leaders, "crowd", "band"), ["crowd", "band"]
        )
    )


def _with_outlier_counts(members: DataFrame) -> Measured:
    """Return members of multi-group blocks, with each block's ``largest`` group and outlier count ``n_strays``."""
    group_sizes = members.groupBy("crowd", "group").count().groupBy("crowd")
    n_outliers = F.sum("count") - F.max("count")
    block_stats = group_sizes.agg(
        F.max_by("group", "count").alias("largest"), n_outliers.alias("n_strays")
    )
    return materialise(
        skew_aware_join(
            members, materialise(block_stats.filter(F.col("n_strays") > 0)), ["crowd"]
        )
    )


def _split_by_rare_words(members: DataFrame, matcher: _Judge) -> DataFrame:
    """Reassign each member to one block for each of its rarest words, ranked by frequency across all members.

    Similar lines still share a block. ``n_left`` counts a line's words from the blocking word on, rarest first.
    A common passage puts a line in many blocks, so members are deduplicated to read each line's words only once.
    """
    with_symbols = skew_aware_join(
        members.select(*_MEMBER_COLUMNS).distinct(), matcher.spellings, ["form"]
    )
    sample_interval = max(
        min(matcher.spellings.n_bytes // _MIN_SAMPLE_BYTES, _COUNT_WORDS_IN_EVERY), 1
    )
    rare_words = rarest_words(
        with_symbols, F.col("form") % sample_interval == 0, matcher.likeness.percent
    )
    n_left = (F.col("n_words") - F.min("rank")).alias("n_left")
    return materialise(
        rare_words.groupBy(F.col("word").alias("crowd"), *_MEMBER_COLUMNS).agg(n_left)
    ).frame


def _merge_groups(groups: Measured, later: Measured) -> Measured:
    """Apply the merges in ``later`` to ``groups`` and append the forms that were previously ungrouped."""
    return materialise(
        _remap_groups(groups.frame, later).unionByName(
            skew_aware_join(later.frame, groups, ["form"], "left_anti")
        )
    )


def _with_other_prefix(members: Measured, *join_keys: str) -> Measured:
    return rename_columns(
        members,
        **{
            name: f"other_{name}"
            for name in members.frame.columns
            if name not in join_keys
        },
    )


def _remap_groups(df: DataFrame, groups: Measured) -> DataFrame:
    """Remap ``group`` through the ``(form, group)`` lookup in ``groups``, leaving unmatched rows unchanged."""
    joined = skew_aware_join(
        df, rename_columns(groups, form="group", group="new_group"), ["group"], "left"
    )
    return joined.withColumn("group", F.coalesce("new_group", "group")).drop(
        "new_group"
    )


def _fetch_form_symbols(texts: DataFrame, forms: DataFrame) -> Measured:
    """Return ``(form, symbols)`` for each of ``forms``, reading its words from one of its occurrences."""
    lines_to_fetch = materialise(
        forms.groupBy(*_DOC_KEY).agg(F.collect_set("line_no").alias("line_nos"))
    )
    with_lines = select_once(
        skew_aware_join(texts, lines_to_fetch, _DOC_KEY),
        "line_nos",
        F.split("text", "\n").alias("lines"),
    )
    lines = with_lines.select("lines", F.explode("line_nos").alias("line_no"))
    words = lines.select(normalised_words(F.get("lines", "line_no")).alias("words"))
    form_symbols = words.select(
        F.xxhash64("words").alias("form"), word_symbols(F.col("words")).alias("symbols")
    )
    return with_broadcast_overhead(materialise(form_symbols.distinct()))


def _find_lines_to_remove(
    occurrences: DataFrame, forms: DataFrame, similar_groups: DataFrame
) -> Measured:
    """Return ``(*_DOC_KEY, removed_lines)``, listing all but the first occurrence in each duplicate group."""
    duplicate_forms = (
        forms.filter(F.col("n") > 1)
        .select("form")
        .unionByName(similar_groups, allowMissingColumns=True)
    )
    groups = materialise(
        duplicate_forms.groupBy("form").agg(
            F.coalesce(F.max("group"), "form").alias("group")
        )
    )
    grouped = skew_aware_join(occurrences, groups, ["form"])
    first_occurrences = (
        grouped.groupBy("group")
        .agg(F.min(F.struct(*_LINE_KEY)).alias("place"))
        .select("place.*")
    )
    line_keys = grouped.select(*_LINE_KEY).unionByName(
        first_occurrences.toDF(*_DOC_KEY, "spared"), allowMissingColumns=True
    )
    removed_line_nos = F.sort_array(
        F.array_except(F.collect_set("line_no"), F.collect_set("spared"))
    )
    removals = line_keys.groupBy(*_DOC_KEY).agg(removed_line_nos.alias("removed_lines"))
    return materialise(removals.filter(F.size("removed_lines") > 0))
