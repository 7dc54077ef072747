"""Declared schemas of the input tables and of the typed tables the parsers
produce. Reading with a declared schema avoids inference scans and pins the
types every job relies on."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


VIEWING_FACT = _schema(
    ("viewing_id", LongType()),
    ("member_id", LongType()),
    ("title_id", LongType()),
    ("device_id", LongType()),
    ("location_id", LongType()),
    ("start_date_id", StringType()),
    ("start_hour_id", StringType()),
    ("seconds", DoubleType()),
    ("completed", IntegerType()),
    ("viewing_cost", DoubleType()),
    ("started_at", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()),
)

TITLE_DIM = _schema(
    ("title_id", LongType()),
    ("title", StringType()),
    ("content_type", StringType()),
    ("genre", StringType()),
    ("secondary_genres", StringType()),
    ("minutes", IntegerType()),
    ("is_original", BooleanType()),
    ("origin_country", StringType()),
    ("language", StringType()),
    ("added_on", DateType()),
    ("minimum_age", IntegerType()),
    ("updated_at", TimestampNTZType()),
)

MEMBER_DIM = _schema(
    ("member_id", LongType()),
    ("country", StringType()),
    ("age", IntegerType()),
    ("age_band", StringType()),
    ("gender", StringType()),
    ("joined_on", DateType()),
    ("tenure_months", IntegerType()),
    ("plan", StringType()),
    ("main_device", StringType()),
    ("status", StringType()),
    ("updated_at", TimestampNTZType()),
)

LOCATION_DIM = _schema(
    ("location_id", LongType()),
    ("country", StringType()),
    ("region", StringType()),
    ("city", StringType()),
    ("utc_offset", StringType()),
    ("language", StringType()),
    ("currency", StringType()),
    ("population", LongType()),
    ("mean_income", DecimalType(10, 2)),
    ("internet_penetration", DecimalType(5, 4)),
)

STORE_LINES = _schema(("file", StringType()), ("line_no", LongType()), ("line", StringType()))
TPCH_LINES = _schema(("file", StringType()), ("line_no", LongType()), ("line", StringType()))
TEXT_LINES = _schema(("file", StringType()), ("line_no", LongType()), ("value", StringType()))

TABLES = {
    "viewing_fact": VIEWING_FACT,
    "title_dim": TITLE_DIM,
    "member_dim": MEMBER_DIM,
    "location_dim": LOCATION_DIM,
    "store_lines": STORE_LINES,
    "tpch_lines": TPCH_LINES,
    "text_lines": TEXT_LINES,
}

# Typed tables produced from raw lines.
CUSTOMERS = _schema(
    ("custkey", LongType()),
    ("name", StringType()),
    ("address", StringType()),
    ("nationkey", IntegerType()),
    ("phone", StringType()),
    ("acctbal", DecimalType(12, 2)),
    ("mktsegment", StringType()),
    ("comment", StringType()),
)

ORDERS = _schema(
    ("orderkey", LongType()),
    ("custkey", LongType()),
    ("orderstatus", StringType()),
    ("totalprice", DecimalType(12, 2)),
    ("orderdate", DateType()),
    ("orderpriority", StringType()),
    ("clerk", StringType()),
    ("shippriority", IntegerType()),
    ("comment", StringType()),
)

SALES = _schema(
    ("file", StringType()),
    ("line_no", LongType()),
    ("row_id", LongType()),
    ("order_id", StringType()),
    ("order_date", StringType()),
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("state", StringType()),
    ("postal_code", StringType()),
    ("product_id", StringType()),
    ("category", StringType()),
    ("sales", DecimalType(18, 4)),
    ("quantity", DoubleType()),
    ("profit", DecimalType(18, 4)),
)

REJECTS = _schema(
    ("file", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
    ("reason", StringType()),
)
