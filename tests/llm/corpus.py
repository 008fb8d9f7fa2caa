"""Helpers for building small test corpora from synthetic words."""

import random
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.llm.tables import CORPUS_TABLES
from fareband.sources.tables import create_dataframe

SYLLABLES = {
    "north": "th an er ing sh ow ed ly ck".split(),
    "south": "ña do ci ón as ue ll os ía".split(),
    "east": "жи ва ко то ря ны ще лу да".split(),
}

BLANK_TEXTS = [None, "", " \t\r\n"]


def words(rng: random.Random, n_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    return " ".join(words(rng, n_words, language))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions or insertions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + 1] = words(
            rng, rng.choice([0, 1, 1, 2]) if len(tokens) > 1 else 1
        )
    return " ".join(tokens)


def make_docs_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns, plus a dotted name."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*names, "row", "_salt", "a.b"))
    )


def write_corpus(
    spark: SparkSession, data_dir: Path, **tables: Iterable[Sequence]
) -> str:
    """Write all corpus tables to a directory. Tables that are not provided are written empty."""
    for name, schema_ddl in CORPUS_TABLES.items():
        create_dataframe(spark, tables.get(name, ()), schema_ddl).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def groups_of[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, set[Node]]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components
