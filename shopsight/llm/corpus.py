"""Reading corpus tables and the word view of a text shared by the operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.plans.tables import output_root, run_folder
from shopsight.sources.readers import table_path

# Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\v\f\r"

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``source_dir``, in a session made ready for the operators.

    Names a checkpoint folder where none is set, and lets Python workers on
    this machine import the package from where it was imported here.
    """
    output_root(spark)
    home = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", home)
    return spark.read.parquet(table_path(source_dir, name))


def stored(table: DataFrame, job: str) -> DataFrame:
    """``table`` written to a new folder beside the session's checkpoints, and reread."""
    folder = run_folder(table.sparkSession, job)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def texts(docs: DataFrame, *more: Column) -> DataFrame:
    """doc_id and the text's UTF-8 bytes (null text: empty), plus ``more``."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), *more)


def unused_name(table: DataFrame) -> str:
    """A column name that ``table`` doesn't have."""
    return "_" + max(table.columns, key=len, default="")


def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of an Arrow batch as tuples."""
    return zip(*(column.to_pylist() for column in batch.columns))


class WordCodes(dict):
    """64-bit codes of words, remembered up to ``limit`` words per process."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(codes: np.ndarray) -> np.ndarray:
    """Scatter 64-bit codes evenly (multiply and xor-shift, a bijection)."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for every run of ``size`` consecutive codes.

    The hash is a polynomial in an odd base.  Long runs take theirs from sums
    over the whole list, in which each code is divided by the power of its place.
    """
    if len(codes) < size:
        return np.empty(0, np.uint64)
    n = len(codes) - size + 1
    if size > 12:
        powers, inverses = (np.cumprod(np.r_[np.uint64(1), np.full(len(codes) - 1, b, np.uint64)])
                            for b in (BASE, INVERSE))
        sums = np.r_[np.uint64(0), np.cumsum(codes * inverses)]
        return mix((sums[size:] - sums[:n]) * powers[size - 1:])
    total = codes[:n].copy()
    for k in range(1, size):
        total *= BASE
        total += codes[k:n + k]
    return mix(total)
