"""Exact Jaccard similarity self-join of documents on their word shingles, using prefix trees.

1. Reduce shingle sets to profiles of globally ordered, weighted tokens; see ``shingle_profiles``.
2. Apply prefix filtering: similar profiles must share a prefix token. Profiles are assigned to the *groups* that own
   their prefix tokens, and a task self-joins each group using a prefix tree.
3. Split *skewed groups*, which are too large for one task, into blocks. Profiles that a linear-time pass finds to be
   linked share a *label* and are not compared with each other. All other pairs are compared block by block.
4. Emit one edge and a link count per profile from each task, rather than all pairs, and compute connected components.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.functions.values import total
from fareband.llm.components import connected_components
from fareband.llm.prefix_tree import TokenSets, is_similar, similar_sets
from fareband.llm.shingle_profiles import profile_sets
from fareband.llm.staging import skew_aware_join, materialise
from fareband.operators.sizing import Measured

_PROFILES_PER_GROUP = 256
# A profile with more tokens than this counts more than once towards the block size.
_TOKENS_PER_PLACE = 256


def jaccard_join(
    docs: DataFrame,
    n_words: int = 5,
    percent: int = 75,
    *,
    count_links: bool = True,
    block_size: int = 1024
) -> DataFrame:
    """Cluster near-duplicates, returning ``(doc_id, n_shingles, component_id, n_links)`` for every input row.

    ``docs`` requires an integer ``doc_id`` and ``text``; other columns are ignored. Text is split on ASCII
    whitespace and A-Z is lowercased. A document's set holds its distinct shingles of ``n_words`` words, or a single
    shingle if it has fewer words. Two documents are linked if their Jaccard similarity is at least ``percent``.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts directly linked rows.

    Counting links requires all-pairs comparison in a skewed group whose similarities are near the threshold. Set
    ``count_links=False`` to skip that work and omit ``n_links``. ``block_size`` bounds the number of profiles on
    each side of a task and does not affect the result.

    Null or blank text has an empty set and no links. Long texts are never truncated. Each row is a separate
    document, so duplicate rows link to each other. A row with a null id is linked as usual but never supplies the
    component id. Empty input returns no rows.
    """
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError("n_words must be at least 1, and percent between 1 and 100.")
    members, sets, profiles = profile_sets(docs, n_words, percent)
    matches = materialise(
        _find_matches(profiles, percent, block_size, count_links)
    ).frame
    joined = skew_aware_join(
        members, _summarise_sets(sets, profiles, matches, percent), ["set_key"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the rows with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Filtering is by id: rows sharing an id are all kept if it is the smallest in any component. Null ids are kept.
    """
    is_canonical = (F.col("component_id") == F.col("doc_id")).alias("leads")
    by_id = (
        jaccard_join(docs, n_words, percent, count_links=False)
        .select("doc_id", is_canonical)
        .groupBy("doc_id")
    )
    duplicate_ids = materialise(
        by_id.agg(F.max("leads").alias("leads"))
        .filter(~F.col("leads"))
        .select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return skew_aware_join(rows, duplicate_ids, ["doc_id"], "left_anti").select("row.*")


def _find_matches(
    profiles: Measured, percent: int, block_size: int, count_links: bool
) -> DataFrame:
    """Return ``(profile, root, n_links)``, where ``root`` is in the same component and the link count is partial."""
    assignments = _assign_prefix_groups(profiles, percent)
    group_sizes = assignments.groupBy("group").agg(
        F.count("*").alias("n_profiles"), F.sum("places").alias("n_places")
    )
    skewed = materialise(group_sizes.filter(F.col("n_places") > block_size))
    if not skewed.n_bytes:
        return _join_blocks(
            _replicate_to_block_pairs(assignments, F.lit(0), F.lit(1), F.lit(1)),
            profiles,
            percent,
        )

    skewed_assignments = skew_aware_join(assignments, skewed, ["group"])
    find_linked = (
        _match_cliques
        if count_links
        else partial(_match_first_block, block_size=block_size)
    )
    linked = materialise(find_linked(skewed_assignments, profiles, percent))
    labelled = skew_aware_join(assignments, linked, ["profile"], "left").withColumn(
        "label", F.coalesce("root", "profile")
    )
    return _join_blocks(
        _block_by_dominant_label(labelled, skewed, block_size), profiles, percent
    ).unionByName(linked.frame)


def _assign_prefix_groups(profiles: Measured, percent: int) -> DataFrame:
    """Assign profiles to groups by prefix token, returning ``(group, profile, label, places, owned)``.

    ``owned`` lists the profile's prefix tokens that belong to the group.
    """
    n_buckets = math.ceil(profiles.frame.count() / _PROFILES_PER_GROUP) or 1
    size_units = F.ceil(F.size("tokens") / _TOKENS_PER_PLACE).alias("places")
    prefixes = profiles.frame.select(
        "profile", size_units, F.explode(_prefix_tokens(percent)).alias("token")
    )
    token_stats = prefixes.groupBy("token").agg(
        F.min("profile").alias("first"), F.count("*").alias("n")
    )
    # Group tokens by their smallest profile id, so near-duplicates are compared in a few groups, not one per token.
    # Bucket rare tokens into shared groups to avoid spending a task on just two profiles.
    group = F.when(F.col("n") > _PROFILES_PER_GROUP, F.col("first")).otherwise(
        F.pmod("first", F.lit(n_buckets))
    )
    token_groups = materialise(
        token_stats.filter(F.col("n") > 1).select("token", group.alias("group"))
    )
    grouped = skew_aware_join(prefixes, token_groups, ["token"]).groupBy(
        "group", "profile", "places"
    )
    return materialise(
        grouped.agg(F.collect_list("token").alias("owned"))
    ).frame.withColumn("label", F.col("profile"))


def _prefix_tokens(percent: int) -> Column:
    """Return the tokens whose suffix weight meets the threshold. Any match's first shared token is among them."""

    def accumulate(acc: Column, weight: Column) -> Column:
        in_prefix = (100 * acc["left"] >= percent * F.col("size")).cast("int")
        return F.struct(
            (acc["left"] - weight).alias("left"),
            (acc["length"] + in_prefix).alias("length"),
        )

    initial = F.struct(F.col("shared").alias("left"), F.lit(0).alias("length"))
    return F.slice("tokens", 1, F.aggregate("weights", initial, accumulate)["length"])


def _match_cliques(crowded: DataFrame, profiles: Measured, percent: int) -> DataFrame:
    """Match profiles that contain enough of their skewed group's common tokens to guarantee pairwise similarity."""
    members = skew_aware_join(
        crowded.select("group", "profile", "n_profiles"), profiles, ["profile"]
    )
    member_cols = ("group", "n_profiles", "profile", "size", "n_rows")
    tokens = members.select(
        *member_cols,
        F.inline(F.arrays_zip("tokens", "weights")).alias("token", "weight")
    )
    counts = tokens.groupBy("group", "n_profiles", "token", "weight").count()
    common = materialise(
        counts.filter(2 * F.col("count") > F.col("n_profiles")).select(
            "group", "token", "weight"
        )
    )
    totals = materialise(
        common.frame.groupBy("group").agg(F.sum("weight").alias("whole"))
    )

    overlaps = (
        skew_aware_join(tokens, common, ["group", "token"], "left_semi")
        .groupBy(*member_cols)
        .agg(F.sum("weight").alias("part"))
    )
    min_overlap = 2 * F.col("part") - F.col("whole")
    eligible = skew_aware_join(overlaps, totals, ["group"]).filter(
        is_similar(min_overlap, F.col("size"), F.col("size"), percent)
    )
    # Assign each profile only to the clique of its largest skewed group to avoid double-counting links.
    largest_group = F.max_by("group", F.struct("n_profiles", "group")).alias("group")
    assigned = materialise(
        eligible.groupBy("profile", "n_rows").agg(largest_group)
    ).frame
    cliques = materialise(
        assigned.groupBy("group").agg(
            F.min("profile").alias("root"), F.sum("n_rows").alias("n_all")
        )
    )
    n_links = (F.col("n_all") - F.col("n_rows")).alias("n_links")
    return skew_aware_join(assigned, cliques, ["group"]).select(
        "profile", "root", n_links
    )


def _match_first_block(
    crowded: DataFrame, profiles: Measured, percent: int, block_size: int
) -> DataFrame:
    """Join each skewed group with its first block and return the components as matches with zero link counts."""
    n_blocks = F.ceil(F.col("n_places") / block_size)
    matches = _join_blocks(
        _replicate_to_block_pairs(crowded, _assign_block(n_blocks), F.lit(1), n_blocks),
        profiles,
        percent,
    )
    return _components(matches).select(
        "profile", F.col("component").alias("root"), F.lit(0).alias("n_links")
    )


def _block_by_dominant_label(
    assignments: DataFrame, skewed: Measured, block_size: int
) -> DataFrame:
    """Build block pairs covering all profile pairs except those within a skewed group's dominant label."""
    label_sizes = (
        skew_aware_join(assignments, skewed, ["group"])
        .groupBy("group", "label")
        .agg(F.sum("places").alias("places"))
    )
    layouts = label_sizes.groupBy("group").agg(
        F.max_by("label", "places").alias("main"),
        F.ceil(F.max("places") / block_size).alias("n_closed"),
        F.ceil((F.sum("places") - F.max("places")) / block_size).alias("n_open"),
    )
    with_layout = skew_aware_join(
        assignments, materialise(layouts), ["group"], "left"
    ).fillna({"n_closed": 0, "n_open": 1})
    n_open = F.col("n_open")
    n_closed = F.col("n_closed")
    block = F.when(
        F.col("label") == F.col("main"), n_open + _assign_block(n_closed)
    ).otherwise(_assign_block(n_open))
    return _replicate_to_block_pairs(
        with_layout.filter(n_open > 0), block, n_open, n_open + n_closed
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("profile", "group"), F.greatest(n_blocks, F.lit(1)))


def _replicate_to_block_pairs(
    assignments: DataFrame, block: Column, n_open: Column, n_blocks: Column
) -> DataFrame:
    """Replicate each row to every block pair ``(low, high)`` that includes its block and has ``low < n_open``."""
    others = F.sequence(
        F.lit(0), F.when(block < n_open, n_blocks).otherwise(n_open) - 1
    )
    paired = assignments.select(
        "group",
        "profile",
        "label",
        "owned",
        block.alias("block"),
        F.explode(others).alias("other"),
    )
    return paired.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )


def _join_blocks(paired: DataFrame, profiles: Measured, percent: int) -> DataFrame:
    def join_pair(cell: pa.Table) -> pa.Table:
        return _join_block_pair(cell, percent)

    block_pairs = skew_aware_join(paired, profiles, ["profile"]).groupBy(
        "group", "low", "high"
    )
    return block_pairs.applyInArrow(
        join_pair, "profile bigint, root bigint, n_links bigint"
    )


def _join_block_pair(cell: pa.Table, percent: int) -> pa.Table:
    """Join the profiles in a group's ``low`` and ``high`` blocks, excluding pairs with the same label."""
    profiles, labels, n_rows, blocks = (
        cell[name].to_numpy() for name in ("profile", "label", "n_rows", "block")
    )
    low = cell["low"][0].as_py()
    high = cell["high"][0].as_py()
    indexed = np.flatnonzero(blocks == low)
    probes = np.flatnonzero(blocks == high)
    roots = np.arange(len(cell))
    n_links = np.zeros(len(cell), np.int64)
    if len(indexed) and len(probes):
        sets, weights, is_owned = _encode_tokens(cell)
        for idx, similar in similar_sets(
            sets.take(indexed), sets.take(probes), weights, is_owned, percent
        ):
            row = indexed[idx]
            neighbours = probes[similar[similar > idx] if low == high else similar]
            neighbours = neighbours[labels[neighbours] != labels[row]]
            n_links[row] += n_rows[neighbours].sum()
            n_links[neighbours] += n_rows[row]
            if (roots[neighbours] != roots[row]).any():
                roots[np.isin(roots, roots[neighbours])] = roots[row]
    return pa.table(
        {"profile": profiles, "root": profiles[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _encode_tokens(cell: pa.Table) -> tuple[TokenSets, np.ndarray, np.ndarray]:
    """Index a block pair's tokens in global order. Return the encoded sets, token weights and ownership mask."""
    tokens, frequencies, weights, owned = (
        cell[name].combine_chunks().flatten().to_numpy()
        for name in ("tokens", "frequencies", "weights", "owned")
    )
    vocabulary, first_indices, inverse = np.unique(
        tokens, return_index=True, return_inverse=True
    )
    order = np.argsort(frequencies[first_indices], kind="stable")
    ends = np.cumsum(cell["tokens"].combine_chunks().value_lengths())
    sets = TokenSets(
        np.split(np.argsort(order)[inverse], ends[:-1]), cell["size"].to_numpy()
    )
    return sets, weights[first_indices[order]], np.isin(vocabulary[order], owned)


def _components(matches: DataFrame) -> DataFrame:
    return connected_components(matches.select("profile", "root").toDF("a", "b")).toDF(
        "profile", "component"
    )


def _summarise_sets(
    sets: DataFrame, profiles: Measured, matches: DataFrame, percent: int
) -> Measured:
    """Aggregate cross-profile, within-profile and exact-duplicate links into ``(set_key, component_id, n_links)``."""
    cliques = profiles.frame.filter(
        is_similar(F.col("shared"), F.col("size"), F.col("size"), percent)
    )
    profile_stats = (
        _components(matches)
        .unionByName(matches.drop("root"), allowMissingColumns=True)
        .unionByName(
            cliques.select("profile", F.col("n_rows").alias("n_alike")),
            allowMissingColumns=True,
        )
        .groupBy("profile")
        .agg(
            F.max("component").alias("component"),
            F.max("n_alike").alias("n_alike"),
            total("n_links").alias("n_out"),
        )
    )
    sets = skew_aware_join(
        sets.filter(F.col("profile").isNotNull()),
        materialise(profile_stats),
        ["profile"],
        "left",
    ).unionByName(sets.filter(F.col("profile").isNull()), allowMissingColumns=True)
    labelled = sets.select(
        "set_key",
        "first_id",
        F.coalesce(
            "component",
            F.when(F.col("n_alike").isNotNull(), F.col("profile")),
            "set_key",
        ).alias("component"),
        (F.coalesce("n_alike", "n_copies") - 1 + F.coalesce("n_out", F.lit(0))).alias(
            "n_links"
        ),
    )
    min_ids = materialise(
        labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return materialise(
        skew_aware_join(labelled, min_ids, ["component"]).select(
            "set_key", "component_id", "n_links"
        )
    )
