"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from fareband.operators.encoding import OfferProfile
from fareband.operators.sizing import SMALL_TABLE_SETTING
from fareband.plans.banding import approx_price_bands
from fareband.plans.cleaning import cheapest_offers_preview, stable_offer_sample
from fareband.plans.coding import (
    encode_feed_with_saved_codes,
    encode_test_rows_from_training,
    label_reindex,
)
from fareband.plans.features import one_hot_feature_vectors, stable_train_test_split
from fareband.plans.monitoring import model_agreement, worst_predicted_routes
from fareband.plans.training import naive_bayes_job
from fareband.schemas import CATEGORY_COLUMNS, OFFER_COLUMNS
from fareband.sources.tables import read_table
from tests.support import session_settings, write_tables

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8_000

JOBS_WITH_LOOKUPS = [
    encode_test_rows_from_training,
    encode_feed_with_saved_codes,
    label_reindex,
    naive_bayes_job,
]


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_cleaning_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = explain_plan(stable_offer_sample(spark, awkward_dir))
    filters, read_schema = (
        re.search(f"{field}: (.*)", plan)[1]
        for field in ("PushedFilters", "ReadSchema")
    )
    assert all(
        expr in filters
        for expr in (
            "EqualTo(fare,Flexible)",
            "IsNotNull(vehicle_class)",
            "Not(EqualTo(price",
        )
    )
    assert re.findall(r"(\w+):", read_schema) == ["id", *OFFER_COLUMNS, "fare"]


@pytest.mark.parametrize(
    "job",
    [
        *JOBS_WITH_LOOKUPS,
        approx_price_bands,
        cheapest_offers_preview,
        one_hot_feature_vectors,
        stable_train_test_split,
    ],
)
def test_offers_are_not_shuffled(spark, awkward_dir, job):
    assert not re.search(r"\bExchange\b", explain_plan(job(spark, awkward_dir)))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("job", JOBS_WITH_LOOKUPS)
def test_large_lookup_tables_are_not_broadcast(spark, awkward_dir, job):
    assert "Broadcast" not in explain_plan(job(spark, awkward_dir))


@pytest.mark.parametrize(("n_origins", "n_shuffled_joins"), [(3, 0), (5_000, 1)])
def test_only_high_cardinality_columns_use_shuffle_joins(
    spark, n_origins, n_shuffled_joins
):
    cardinalities = dict.fromkeys(CATEGORY_COLUMNS, 3) | {"origin": n_origins}
    categories = {
        column: (F.col("id") % cardinality).cast("string")
        for column, cardinality in cardinalities.items()
    }
    offers = spark.range(5_000).withColumns(
        categories | {"price": F.col("id") + 0.5, "duration": F.lit(1.0)}
    )
    with session_settings(spark, {SMALL_TABLE_SETTING: "10000"}):
        profile = OfferProfile.of(offers)
        assert not profile.counts.is_small
        plan = explain_plan(profile.encoding().apply(offers), "simple")
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (
        4 - n_shuffled_joins,
        n_shuffled_joins,
    )
    assert bool(re.search(r"\bExchange\b", plan)) == bool(n_shuffled_joins)


def test_agreement_plan_is_independent_of_model_count(spark, tmp_path):
    plan_trees = []
    for n_models in (5, 1_200):
        log = [
            {
                "log_id": n,
                "case_id": n // 5,
                "model_name": f"model {n}",
                "prediction": 1,
            }
            for n in range(n_models)
        ]
        pairs = model_agreement(
            spark, write_tables(tmp_path / str(n_models), prediction_log=log)
        )
        plan_trees.append(explain_plan(pairs).partition("\n\n")[0])
        assert pairs.count() == 2 * n_models
    assert plan_trees[0] == plan_trees[1]


def test_worst_routes_plan_uses_partial_window_group_limit(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        explain_plan(worst_predicted_routes(spark, awkward_dir), "simple"),
    )
