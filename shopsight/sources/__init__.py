"""Readers with explicit schemas and versioned table writers."""

from shopsight.sources.schemas import (
    CLICK_LOG_SCHEMA,
    PRODUCTS_SCHEMA,
    REVIEWS_SCHEMA,
    SHOPPER_REQUESTS_SCHEMA,
)
from shopsight.sources.readers import read_csv, read_table, table_path
from shopsight.sources.sinks import append_run, read_latest, read_runs, write_version

__all__ = [
    "CLICK_LOG_SCHEMA",
    "PRODUCTS_SCHEMA",
    "REVIEWS_SCHEMA",
    "SHOPPER_REQUESTS_SCHEMA",
    "append_run",
    "read_csv",
    "read_latest",
    "read_runs",
    "read_table",
    "table_path",
    "write_version",
]
