"""Feature jobs on the encoded offers: train/test splits, one-hot encoding and feature statistics."""

from decimal import Decimal
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.lots import (
    TRAIN_FRACTION,
    TREE_TRAIN_FRACTION,
    hash_bucket,
    split_name,
    is_within_fraction,
)
from fareband.functions.values import total
from fareband.models.slots import SlotLayout
from fareband.models.tally import Tally
from fareband.operators.association import (
    EXACT_DECIMAL_TYPE,
    chi_square_association,
    pearson,
)
from fareband.operators.counts import count_by
from fareband.operators.lookups import join_lookup
from fareband.operators.sizing import checkpoint, materialize
from fareband.schemas import CODE_COLUMNS, FEATURE_COLUMNS
from fareband.sources.tables import create_dataframe, read_table


def stable_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each encoded offer to train or test, for both a 75/25 and a 70/30 split."""
    encoded = read_table(spark, data_dir, "coded_offers").withColumn(
        "lot", hash_bucket("row_id")
    )
    return encoded.select(
        "row_id",
        "label",
        split_name(is_within_fraction(F.col("lot"), TRAIN_FRACTION)).alias("side_75"),
        split_name(is_within_fraction(F.col("lot"), TREE_TRAIN_FRACTION)).alias(
            "side_70"
        ),
    )


def random_train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = TRAIN_FRACTION,
    seed: int = 1,
) -> DataFrame:
    """Randomly split the encoded offers. A single draw per row puts each row in exactly one split."""
    split = split_name(F.rand(seed) < train_share)
    return read_table(spark, data_dir, "coded_offers").select(
        "row_id", "label", split.alias("side")
    )


def one_hot_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse one-hot vector for each encoded offer, represented by its size and active indices."""
    encoded = read_table(spark, data_dir, "coded_offers")
    layout = SlotLayout.of(encoded)
    return encoded.select(
        "row_id",
        "label",
        F.lit(layout.size).alias("n_slots"),
        layout.set_slots().alias("set_slots"),
    )


def categorical_slot_detection(
    spark: SparkSession, data_dir: str, *, max_categories: int = 4
) -> DataFrame:
    """Identify the low-cardinality feature vector slots that tree models should treat as categorical.

    The vector holds the one-hot indicators of the four category codes, then the duration bucket as a
    numeric feature. All statistics are derived from code frequencies, so no vectors are materialized.
    """
    codes = read_table(spark, data_dir, "coded_offers").unpivot(
        [], list(FEATURE_COLUMNS), "column_name", "code"
    )
    counts = checkpoint(count_by(codes, "column_name", "code"))
    max_codes = dict(counts.groupBy("column_name").max("code").collect())
    layout = SlotLayout.below_largest(
        {column: max_codes.get(column) for column in CODE_COLUMNS.values()}
    )

    buckets = counts.filter(F.col("column_name") == "duration_buckets")
    nonzero = F.when(F.col("code") != 0, F.col("n"))
    n_rows, n_buckets, n_nonzero = buckets.agg(
        total("n"), F.count("*"), total(nonzero)
    ).first()
    bucket_values = (
        sorted(row.code for row in buckets.collect())
        if n_buckets <= max_categories
        else None
    )
    numeric_slot = create_dataframe(
        spark,
        [(layout.size, "duration_buckets", None, n_buckets, n_nonzero, bucket_values)],
        "slot int, column_name string, code int, n_values int, n_nonzero bigint, values array<int>",
    )

    n_active = F.coalesce("n", F.lit(0))
    distinct_values = F.array_compact(
        F.array(F.when(n_active < n_rows, 0), F.when(n_active > 0, 1))
    )
    indicators = layout.to_table(spark).join(counts, ["column_name", "code"], "left")
    indicators = indicators.select(
        "slot",
        "column_name",
        "code",
        F.size(distinct_values),
        n_active,
        distinct_values,
    )

    is_categorical = F.col("n_values") <= max_categories
    category_metadata = {
        "is_categorical": is_categorical,
        "categories": F.when(is_categorical, F.col("values")),
    }
    return numeric_slot.union(indicators).withColumns(category_metadata).drop("values")


def indicator_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all indicators with each other and with the price band, to find redundant and predictive ones.

    A row has at most six nonzero features, so the cross products are aggregated sparsely. Only the
    result has a row for every pair of features.
    """
    case_counts = Tally.of(read_table(spark, data_dir, "coded_offers"))
    label_slot = case_counts.layout.size
    a = F.col("a")
    b = F.col("b")
    products = checkpoint(_gram_matrix(case_counts))

    names = case_counts.layout.to_table(spark).select(
        F.col("slot").alias("a"), F.concat_ws("=", "column_name", "code")
    )
    names = names.union(
        create_dataframe(spark, [(label_slot, "label")], "a int, name string")
    ).toDF("a", "name")
    sum_squares = F.coalesce("product", F.lit(0))
    # A 0/1 indicator's sum equals its sum of squares; the label's sum must be computed separately.
    label_sum = Decimal(
        sum(label * n for label, n in case_counts.rows_by_label.items())
    )
    sum_values = F.when(
        a == label_slot, F.lit(label_sum).cast(EXACT_DECIMAL_TYPE)
    ).otherwise(sum_squares)
    moments = names.join(products.filter(a == b), "a", "left")
    scaled_variance = case_counts.n_rows * sum_squares - sum_values * sum_values
    moments = materialize(
        moments.select(
            "a", "name", sum_values.alias("sum"), scaled_variance.alias("spread")
        )
    )

    pairs = spark.range(label_slot).select(F.col("id").cast("int").alias("a"))
    pairs = pairs.withColumn("b", F.explode(F.sequence(a + 1, F.lit(label_slot)))).join(
        products, ["a", "b"], "left"
    )
    for side in "ab":
        side_moments = moments.frame.toDF(
            side, f"feature_{side}", f"sum_{side}", f"spread_{side}"
        )
        pairs = join_lookup(pairs, moments.narrowed(side_moments), [side])
    covariance = F.coalesce("product", F.lit(0)) * case_counts.n_rows - F.col(
        "sum_a"
    ) * F.col("sum_b")
    return pairs.select(
        "feature_a",
        "feature_b",
        pearson(covariance, F.col("spread_a"), F.col("spread_b")).alias("r"),
    )


def feature_label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's chi-square association with the price band, which is independent of code order."""
    return chi_square_association(
        read_table(spark, data_dir, "coded_offers"), FEATURE_COLUMNS, "label"
    )


def _gram_matrix(case_counts: Tally) -> DataFrame:
    """Sum feature ``a`` times feature ``b`` over all rows, for ``a <= b``, with the label as the last feature."""
    features = [
        (case_counts.layout.slot_of(column), F.lit(1)) for column in FEATURE_COLUMNS
    ]
    features.append((F.lit(case_counts.layout.size), F.col("label")))

    def build_term(left: tuple[Column, Column], right: tuple[Column, Column]) -> Column:
        product = F.col("n").cast(EXACT_DECIMAL_TYPE) * left[1] * right[1]
        return F.struct(
            left[0].alias("a"), right[0].alias("b"), product.alias("product")
        )

    terms = F.array(
        *(build_term(*pair) for pair in combinations_with_replacement(features, 2))
    )
    active_terms = case_counts.frame.select(F.inline(terms)).dropna(subset=["a", "b"])
    return active_terms.groupBy("a", "b").agg(F.sum("product").alias("product"))


JOBS = (
    stable_train_test_split,
    random_train_test_split,
    one_hot_feature_vectors,
    categorical_slot_detection,
    indicator_correlation_matrix,
    feature_label_association,
)
