"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


RAW_OFFER = _schema(
    id=LongType(),
    company=StringType(),
    origin=StringType(),
    destination=StringType(),
    departure=TimestampType(),
    arrival=TimestampType(),
    duration=DoubleType(),
    vehicle_type=StringType(),
    vehicle_class=StringType(),
    price=DoubleType(),
    fare=StringType(),
    seats=IntegerType(),
    meta=StringType(),
    insert_date=TimestampType(),
)

TABLES = {
    "ticket_offers": RAW_OFFER,
    "offer_feed": StructType([StructField("feed_seq", LongType()), *RAW_OFFER.fields]),
    "offer_csv_lines": _schema(
        line_id=LongType(),
        file_name=StringType(),
        line_no=IntegerType(),
        line_text=StringType(),
    ),
    "coded_offers": _schema(
        row_id=LongType(),
        origin_id=IntegerType(),
        destination_id=IntegerType(),
        vehicle_type_id=IntegerType(),
        vehicle_class_id=IntegerType(),
        duration_buckets=IntegerType(),
        label=IntegerType(),
    ),
    "prediction_log": _schema(
        log_id=LongType(),
        case_id=LongType(),
        model_name=StringType(),
        origin=StringType(),
        destination=StringType(),
        label=IntegerType(),
        prediction=IntegerType(),
        probability=ArrayType(DoubleType()),
        scored_at=TimestampType(),
    ),
    "code_book": _schema(
        column_name=StringType(), category=StringType(), code=IntegerType()
    ),
    "band_cuts": _schema(
        column_name=StringType(), cut_no=IntegerType(), cut=DoubleType()
    ),
}

# Raw offer columns retained after cleaning.
OFFER_COLUMNS = (
    "origin",
    "destination",
    "departure",
    "arrival",
    "duration",
    "vehicle_type",
    "vehicle_class",
    "price",
)

# Categorical columns to encode, and the columns that hold their integer codes.
CATEGORY_COLUMNS = ("origin", "destination", "vehicle_type", "vehicle_class")
CODE_COLUMNS = {column: f"{column}_id" for column in CATEGORY_COLUMNS}

# Model input columns, in feature vector order.
FEATURE_COLUMNS = (*CODE_COLUMNS.values(), "duration_buckets")

# Columns added by encoding. The label is the price band.
ENCODED_COLUMNS = (*CODE_COLUMNS.values(), "label", "duration_buckets")

# Number of quantile bands for each discretized numeric column.
PRICE_BANDS = 15
DURATION_BANDS = 10
BANDS = {"price": PRICE_BANDS, "duration": DURATION_BANDS}
