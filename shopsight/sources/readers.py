"""Batch readers for the raw tables.

Tables live as ``<source_dir>/<name>.parquet`` or ``.csv`` (a file or a folder
of part files).  Every read declares its schema, so Catalyst prunes columns and
pushes filters into the Parquet scan without an inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopsight.sources.schemas import SCHEMAS


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of raw table ``name`` under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name``, stored as 'parquet' or 'csv', with its declared schema."""
    if fmt == "csv":
        return read_csv(spark, table_path(source_dir, name, fmt), SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV export with a header row.

    With ``schema`` the file is parsed against it; without, types are
    inferred, which costs an extra pass and is meant for ad hoc files only.
    Leading and trailing spaces are kept: 'Beauty ' and 'Beauty' are
    different categories.  Quoted texts may hold line breaks and doubled
    quotes, so a file is read by one task: export large tables as many files.
    A bare empty field is null, a quoted one is an empty text.
    """
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              # Stands for bare empty fields while parsing; left at its default, "" would be null too.
              .option("nullValue", "\0null\0")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)
