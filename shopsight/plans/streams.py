"""Streaming jobs over the raw tables, with state under the shared folder.

Each job keeps its checkpoint and output under its own fixed folder per
source, so running it again resumes from where the last run stopped, and
two jobs never share a streaming checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.plans.loads import warehouse
from shopsight.sources import table_path
from shopsight.streaming import jobs


def click_stream_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer click sequences kept current from the click stream."""
    out = f"{warehouse(spark, source_dir)}/streams/click_sequences"
    return jobs.click_stream_sequences(spark, table_path(source_dir, "click_log"), out)


def click_stream_product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly click counts per product and event type from the stream."""
    out = f"{warehouse(spark, source_dir)}/streams/click_counts"
    return jobs.click_stream_product_counts(spark, table_path(source_dir, "click_log"), out)


def open_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products in customers' carts that they have not bought since."""
    out = f"{warehouse(spark, source_dir)}/streams/open_carts"
    return jobs.open_carts(spark, table_path(source_dir, "click_log"), out)


def request_stream_intents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intents of shopper requests classified as they arrive."""
    out = f"{warehouse(spark, source_dir)}/streams/request_intents"
    return jobs.request_stream_intents(spark, table_path(source_dir, "shopper_requests"), out)
