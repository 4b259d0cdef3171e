"""Joins that stay balanced when a few keys hold a large share of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of ``one_row`` (a global aggregate, one row by
    construction) to every row of ``df``.

    The single row is broadcast, so ``df`` is neither shuffled nor
    multiplied.
    """
    return df.crossJoin(F.broadcast(one_row))


def hot_keys(fact: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys of ``fact`` holding at least ``min_share`` of its rows.

    At most ``1 / min_share`` keys can qualify, so the result has a proven
    size bound and may be broadcast.  The counts are partial aggregates
    (map-side combine), so finding the hot keys moves only one row per
    key and task through the shuffle; the total is summed from the same
    counts, so the table is scanned once.
    """
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    return (
        with_scalars(counts, total)
        .filter(F.col("_rows") >= F.col("_total") * F.lit(min_share))
        .select(key)
    )


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   min_share: float = 0.001, spread: int = 64,
                   hot: DataFrame | None = None) -> DataFrame:
    """Join a large, skewed fact table to a smaller table on ``key``.

    Rows of keys holding at least ``min_share`` of the fact are salted over
    ``spread`` buckets by a hash of the whole row, and the other side's
    rows for those keys (at most ``1 / min_share`` keys) are copied once
    per bucket; every other key keeps bucket 0.  The join on (key, bucket)
    therefore spreads a hot key over ``spread`` tasks instead of one.  The
    result equals ``fact.join(dim, key, how)`` for ``how`` in {"inner",
    "left", "left_semi", "left_anti"}; ``dim`` may hold several rows per
    key.

    ``hot`` may name the hot keys (a one-column DataFrame of at most a few
    thousand keys) found from a cheaper source, such as a single-column
    scan of the raw table; which keys are salted changes only how work is
    spread, never the result.
    """
    if hot is None:
        hot = hot_keys(fact, key, min_share)
    hot = F.broadcast(hot.select(key).withColumn("_hot", F.lit(True)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(spread))
    salted_fact = (
        fact.join(hot, key, "left")
        .withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0)).cast("int"))
        .drop("_hot")
    )
    buckets = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(
        F.array(F.lit(0))
    )
    salted_dim = (
        dim.join(hot, key, "left")
        .withColumn("_salt", F.explode(buckets))
        .drop("_hot")
    )
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
