"""Explicit schemas of the raw input tables.

Reading with a declared schema skips inference (one full scan saved per
read at scale) and fails fast when a file drifts from the expected layout.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRODUCTS_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("brand", StringType()),
        StructField("price", DoubleType()),
        StructField("description", StringType()),
        StructField("listed_at", TimestampType()),
    ]
)

REVIEWS_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("user_id", LongType()),
        StructField("product_id", LongType()),
        StructField("order_id", LongType()),
        StructField("rating", IntegerType()),
        StructField("interaction_date", DateType()),
        StructField("review_text", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

CLICK_LOG_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("user_id", LongType()),
        StructField("product_id", LongType()),
        StructField("event_type", StringType()),
        StructField("ts", TimestampType()),
        StructField("arrived_at", TimestampType()),
    ]
)

SHOPPER_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_id", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("text", StringType()),
    ]
)

HOUSE_CATALOG_SCHEMA = StructType([f for f in PRODUCTS_SCHEMA if f.name != "description"])

SCHEMAS = {
    "house_catalog": HOUSE_CATALOG_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "click_log": CLICK_LOG_SCHEMA,
    "shopper_requests": SHOPPER_REQUESTS_SCHEMA,
}
