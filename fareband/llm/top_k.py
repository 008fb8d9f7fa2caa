"""Exact top-k maximum inner product search using branch and bound over vectors in columnar layout.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task searches one candidate block
for one query block. Scores are accumulated a few dimensions at a time, starting with the query's largest components.
The contribution of the remaining dimensions is bounded by the product of the two residual norms (Cauchy-Schwarz).
Candidates whose upper bound is below the current k-th best score are pruned before the next dimensions are read.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fareband.llm.arrays import concat_ranges, find_runs

_DIMENSIONS_PER_STEP = 16
_MAX_TASKS = 100_000
# Relative tolerance for rounding error in the bounds, which are floating-point even when the scores are integers.
_BOUND_TOLERANCE = 1e-6


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, as ``(query_id, rank, vec_id, score)``.

    Both inputs require an integer ``vec_id`` and an array ``embedding``; other columns are ignored. Integer vectors
    produce exact integer scores, which must fit in 64 bits. Ranks start at 1, and ties are broken by ascending
    ``vec_id``. If ``skip_own_id`` is set, the candidate with the same ID as the query is excluded.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. Shorter vectors, including
    empty ones, are zero-padded. Rows are deduplicated by ID, keeping the lexicographically smallest vector.
    A query with fewer than ``k`` candidates returns all of them, so empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _select_valid_vectors(
        queries, score_type
    ), _select_valid_vectors(candidates, score_type)
    n_query_blocks, n_candidate_blocks = (
        math.ceil(df.count() / block_rows) or 1 for df in (queries, candidates)
    )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_block(
            _Block.of(query_rows), _Block.of(candidate_rows), k, skip_own_id
        )

    queries = queries.select(
        "*",
        _assign_block(n_query_blocks).alias("across"),
        _explode_blocks(n_candidate_blocks).alias("down"),
    )
    candidates = candidates.select(
        "*",
        _explode_blocks(n_query_blocks).alias("across"),
        _assign_block(n_candidate_blocks).alias("down"),
    )
    # This stage is CPU-heavy relative to its input size, so set the partition count rather than leave it to AQE.
    n_tasks = min(2 * n_query_blocks * n_candidate_blocks, _MAX_TASKS)
    partitioned = [
        df.repartition(n_tasks, "across", "down") for df in (queries, candidates)
    ]
    block_pairs = (
        partitioned[0]
        .groupBy("across", "down")
        .cogroup(partitioned[1].groupBy("across", "down"))
    )
    local_top_k = block_pairs.applyInArrow(
        search, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def is_finite_vector(vector: Column) -> Column:
    """Return true if the vector is non-null and all its components are finite, otherwise false or null."""
    return F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )


def _select_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite_vector(F.col("embedding"))
    )
    return valid_vectors.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").cast(f"array<{element_type}>").alias("vector"),
    )


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")


def _explode_blocks(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


@dataclass(frozen=True)
class _Block:
    """Vectors in columnar layout: ``columns[d]`` holds dimension ``d`` of every vector, aligned with ``ids``."""

    ids: np.ndarray
    columns: np.ndarray
    squared_norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Block":
        ids = rows["id"].to_numpy()
        vectors = rows["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        components = vectors.flatten().to_numpy()
        columns = np.zeros((lengths.max(initial=0), len(ids)), components.dtype)
        columns[
            concat_ranges(np.zeros_like(lengths), lengths),
            np.repeat(np.arange(len(ids)), lengths),
        ] = components
        has_duplicates = len(np.unique(ids)) < len(ids)
        order = np.lexsort([*columns[::-1], ids]) if has_duplicates else np.argsort(ids)
        order = order[find_runs(ids[order])[0]]
        columns = np.ascontiguousarray(columns[:, order])
        return cls(ids[order], columns, _squared_norms(columns))


def _search_block(
    queries: _Block, block: _Block, k: int, skip_own_id: bool
) -> pa.Table:
    query_ids = [queries.ids[:0]]
    vec_ids = [block.ids[:0]]
    scores = [np.zeros(0, block.columns.dtype)]
    for query_id, query in zip(queries.ids, queries.columns[: len(block.columns)].T):
        # Fetching one extra candidate is equivalent to excluding the self-match, and keeps the first step dense.
        candidates = _prune_candidates(query, block, k + skip_own_id)
        if skip_own_id:
            candidates = candidates[block.ids[candidates] != query_id]
        exact_scores = _scores(query, block, candidates)
        top_k = np.argsort(-exact_scores, kind="stable")[:k]
        query_ids.append(np.full(len(top_k), query_id))
        vec_ids.append(block.ids[candidates[top_k]])
        scores.append(exact_scores[top_k])
    return pa.table(
        [np.concatenate(parts) for parts in (query_ids, vec_ids, scores)],
        ["query_id", "vec_id", "score"],
    )


def _prune_candidates(query: np.ndarray, block: _Block, k: int) -> np.ndarray:
    """Return the sorted positions of a superset of the block's top ``k`` candidates, including all ties."""
    active = np.arange(len(block.ids))
    partial_scores = np.zeros(len(active))
    residual_sq_norms = block.squared_norms
    weights = query.astype(float)
    tolerance = (
        _BOUND_TOLERANCE
        * np.linalg.norm(weights)
        * math.sqrt(block.squared_norms.max(initial=0))
    )
    dim_order = np.argsort(-np.abs(weights))
    threshold = -math.inf
    for start in range(0, len(query), _DIMENSIONS_PER_STEP):
        if len(active) <= k:
            break
        dims, remaining_dims = np.split(dim_order[start:], [_DIMENSIONS_PER_STEP])
        values = (
            block.columns[dims]
            if len(active) == len(block.ids)
            else block.columns[np.ix_(dims, active)]
        ).astype(float)
        partial_scores = partial_scores + weights[dims] @ values
        residual_sq_norms = np.maximum(residual_sq_norms - _squared_norms(values), 0)
        partial_top_k = active[np.argpartition(partial_scores, -k)[-k:]]
        threshold = max(threshold, _scores(query, block, partial_top_k).min())
        keep = (
            partial_scores
            + np.linalg.norm(weights[remaining_dims]) * np.sqrt(residual_sq_norms)
            + tolerance
            >= threshold
        )
        active = active[keep]
        partial_scores = partial_scores[keep]
        residual_sq_norms = residual_sq_norms[keep]
    return active


def _scores(query: np.ndarray, block: _Block, positions: np.ndarray) -> np.ndarray:
    """Compute full inner products, using a fixed summation order so that equal vectors get identical scores."""
    return (np.ascontiguousarray(block.columns[: len(query), positions].T) * query).sum(
        axis=1
    )


def _squared_norms(columns: np.ndarray) -> np.ndarray:
    return np.einsum("dn,dn->n", columns, columns, dtype=float)
