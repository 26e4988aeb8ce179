"""Declared schemas of the raw inputs, the operational tables and the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw inputs as they land (before any validation).
RAW_USER_PURCHASE = T.StructType(
    [
        T.StructField("invoice_number", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(12, 4)),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

RAW_MOVIE_REVIEW = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("review_str", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

RAW_LOG_REVIEWS = T.StructType(
    [
        T.StructField("xml", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

RAW_CHART_DATA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("artist", T.StringType()),
        T.StructField("song", T.StringType()),
        T.StructField("indicative_revenue", T.DecimalType(38, 9)),
    ]
    + [T.StructField(c, T.IntegerType()) for c in ("us", "uk", "de", "fr", "ca", "au")]
)

# Chart country columns, in table order.
CHART_COUNTRIES = ("us", "uk", "de", "fr", "ca", "au")

# Operational purchase table: user_purchase(invoice_number varchar(10),
# stock_code varchar(20), detail varchar(1000), quantity int, invoice_date
# timestamp, unit_price numeric(8,3), customer_id int, country varchar(20)).
PURCHASE_LIMITS = {"invoice_number": 10, "stock_code": 20, "detail": 1000, "country": 20}
PURCHASE_PRICE_TYPE = T.DecimalType(8, 3)
PURCHASE_COLUMNS = (
    "invoice_number",
    "stock_code",
    "detail",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)
PURCHASE_TABLE = T.StructType(
    [
        T.StructField("invoice_number", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", PURCHASE_PRICE_TYPE),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
    ]
)
PURCHASE_TABLE_DDL = (
    "invoice_number VARCHAR(10), stock_code VARCHAR(20), detail VARCHAR(1000), "
    "quantity INT, invoice_date TIMESTAMP_NTZ, unit_price DECIMAL(8,3), "
    "customer_id INT, country VARCHAR(20)"
)

# Operational chart table: month varchar(10), position int, artist
# varchar(100), song varchar(100), indicative_revenue numeric, six country ranks.
CHART_LIMITS = {"month": 10, "artist": 100, "song": 100}
CHART_TABLE = RAW_CHART_DATA
CHART_TABLE_DDL = (
    "month VARCHAR(10), position INT, artist VARCHAR(100), song VARCHAR(100), "
    "indicative_revenue DECIMAL(38,9), us INT, uk INT, de INT, fr INT, ca INT, au INT"
)

# Warehouse tables.  Required (REQUIRED mode) columns are not nullable.
WAREHOUSE_MOVIE_REVIEW = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("positive_review", T.IntegerType()),
        T.StructField("review_id", T.LongType(), False),
    ]
)
MOVIE_REVIEW_REQUIRED = ("user_id", "review_id")

WAREHOUSE_LOG_REVIEWS = T.StructType(
    [
        T.StructField("log_id", T.LongType(), False),
        T.StructField("log_date", T.DateType(), False),
        T.StructField("device", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("phone_number", T.StringType()),
    ]
)
LOG_REVIEWS_REQUIRED = ("log_id", "log_date")
LOG_COLUMNS = tuple(f.name for f in WAREHOUSE_LOG_REVIEWS.fields)

# The four log attributes that feed a dimension, with the dimension's id column.
ATTRIBUTE_DIMENSIONS = (
    ("device", "dim_devices", "id_dim_devices"),
    ("location", "dim_location", "id_dim_location"),
    ("os", "dim_os", "id_dim_os"),
    ("browser", "dim_browser", "id_dim_browser"),
)

FACT_COLUMNS = (
    "customerid",
    "id_dim_devices",
    "id_dim_location",
    "id_dim_os",
    "id_dim_browser",
    "amount_spent",
    "review_score",
    "review_count",
    "insert_date",
)
FACT_TABLE = T.StructType(
    [
        T.StructField("customerid", T.LongType()),
        T.StructField("id_dim_devices", T.LongType()),
        T.StructField("id_dim_location", T.LongType()),
        T.StructField("id_dim_os", T.LongType()),
        T.StructField("id_dim_browser", T.LongType()),
        T.StructField("amount_spent", T.DecimalType(38, 3)),
        T.StructField("review_score", T.LongType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("insert_date", T.DateType()),
    ]
)

MONEY = T.DecimalType(38, 3)
