"""Connected components by iterative graph contraction, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.llm.staging import skew_aware_join, rename_columns, materialise
from fareband.operators.sizing import Measured

# Stars and cliques collapse within two steps under one ranking; reseeding it keeps long chains shrinking quickly.
_STEPS_PER_RANKING = 2
# Up to this size, contracting the graph in a single task costs less than planning and tracking the shuffles.
_SMALL_GRAPH_BYTES = 4 * 1024**2


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by an edge in integer columns ``a`` and ``b``.

    Each component is labelled with one of its node IDs. In each step, every node takes the label of its top-ranked
    neighbour under a random ranking, and nodes with the same label are merged. The number of steps is logarithmic in
    the size of the largest component, the edge set keeps shrinking, and adjacency lists are never materialised.
    """
    edges = _deduplicate_edges(edges_df)
    components_df = edges.frame.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    )
    step = 0
    while edges.n_bytes:
        parents = _select_parents(edges.frame, ranking=step // _STEPS_PER_RANKING)
        components_df = (
            _replace_with_parents(components_df, "component", parents)
            if step
            else parents.frame.toDF("node", "component")
        )
        if not parents.is_small:
            components_df = materialise(components_df).frame
        edges = _deduplicate_edges(
            _replace_with_parents(
                _replace_with_parents(edges.frame, "a", parents), "b", parents
            )
        )
        step += 1
    return components_df.select("node", "component")


def _deduplicate_edges(edges_df: DataFrame) -> Measured:
    """Deduplicate undirected edges and drop self-loops."""
    non_loop_df = edges_df.filter(F.col("a") != F.col("b"))
    edges = materialise(
        non_loop_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )
    return (
        edges.narrowed(edges.frame.coalesce(1))
        if edges.is_small and edges.n_bytes <= _SMALL_GRAPH_BYTES
        else edges
    )


def _select_parents(edges_df: DataFrame, ranking: int) -> Measured:
    """Return ``(node, parent)``, where the parent has the lowest seeded hash among the node and its neighbours."""
    a_ranks_first = F.xxhash64("a", F.lit(ranking)) < F.xxhash64("b", F.lit(ranking))
    best_endpoint = F.when(a_ranks_first, F.col("a")).otherwise(F.col("b"))
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), best_endpoint.alias("parent")
    )
    return materialise(
        candidates_df.groupBy("node").agg(
            F.min_by("parent", F.xxhash64("parent", F.lit(ranking))).alias("parent")
        )
    )


def _replace_with_parents(df: DataFrame, column: str, parents: Measured) -> DataFrame:
    joined_df = skew_aware_join(
        df, rename_columns(parents, node=column), [column], "left"
    )
    return joined_df.withColumn(column, F.coalesce("parent", column)).drop("parent")
