"""Load jobs that publish the cleaned tables.

``catalog_load`` publishes the product dimension; ``review_load``
publishes the interactions table and its quarantine side output;
``review_incremental_load`` appends reviews run by run with exactly-once
commits.  Tables live under ``<checkpoint dir>/shopsight/warehouse/<source>``
so every run over the same source replaces the same tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import prepare
from shopsight.sources import read_latest, write_version
from shopsight.sources.sinks import append_run, committed_runs, read_runs
from shopsight.plans.tables import ShopTables, output_root


def warehouse(spark: SparkSession, source_dir: str) -> str:
    """Folder of the tables published from ``source_dir``."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/shopsight/warehouse/{digest}"


def catalog_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the product dimension, one row per product, and return it."""
    table = f"{warehouse(spark, source_dir)}/product_dimension"
    write_version(ShopTables(spark, source_dir).dimension, table)
    return read_latest(spark, table)


def publish_reviews(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                    more: tuple[str, ...] = ()) -> tuple[str, str]:
    """Validate reviews once and publish interactions (with the review columns
    ``more``) and quarantine.

    The validated reviews are persisted for the two writes, so the input is
    read and joined once.
    """
    base = warehouse(spark, source_dir)
    t = ShopTables(spark, source_dir, fmt)
    status = prepare.review_status(t.reviews, t.dimension, more).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        write_version(prepare.valid_interactions(status, more), f"{base}/interactions")
        write_version(prepare.quarantined(status), f"{base}/review_quarantine")
    finally:
        status.unpersist()
    return f"{base}/interactions", f"{base}/review_quarantine"


def review_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the interactions and quarantine tables; return interactions."""
    interactions, _ = publish_reviews(spark, source_dir)
    return read_latest(spark, interactions)


def csv_review_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish interactions with their review texts, and the quarantine, from
    CSV exports of reviews and products; return the interactions."""
    interactions, _ = publish_reviews(spark, source_dir, "csv", ("review_text",))
    return read_latest(spark, interactions)


def review_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the quarantine table and return it."""
    table = f"{warehouse(spark, source_dir)}/review_quarantine"
    write_version(prepare.quarantined(ShopTables(spark, source_dir).status), table)
    return read_latest(spark, table)


INTERACTIONS_SCHEMA = (
    "review_id bigint, user_id bigint, product_id bigint, order_id bigint, rating int, "
    "interaction_date date, product_name string, category string, brand string, price double"
)
QUARANTINE_SCHEMA = (
    "review_id bigint, user_id bigint, product_id bigint, rating int, reason string"
)


def incremental_review_run(spark: SparkSession, reviews: DataFrame, dimension: DataFrame,
                           table_root: str, cutoff: dt.datetime) -> bool:
    """Load the reviews that arrived after the last committed run, up to
    ``cutoff``, as one committed run.  Returns False when nothing is due.

    Review ids already in the interactions table or the quarantine are
    skipped, so a review re-delivered in a later run is never added twice.
    The run's rows and its progress (the cut-off) are committed by one
    marker file; a run stopped before its marker is redone in full.
    """
    runs = committed_runs(spark, table_root)
    last = max(runs) if runs else -1
    previous = dt.datetime.fromisoformat(runs[last]["cutoff"]) if runs else None
    if previous is not None and cutoff <= previous:
        return False
    window = F.col("loaded_at") <= F.lit(cutoff)
    if previous is not None:
        window = window & (F.col("loaded_at") > F.lit(previous))
    fresh = reviews.filter(window)
    interactions_dir = f"{table_root}/interactions"
    quarantine_dir = f"{table_root}/review_quarantine"
    seen = (
        read_runs(spark, interactions_dir, table_root, INTERACTIONS_SCHEMA).select("review_id")
        .unionByName(
            read_runs(spark, quarantine_dir, table_root, QUARANTINE_SCHEMA).select("review_id")
        )
    )
    # Stored ids are first cut to those among this run's ids: with a small
    # run the optimizer broadcasts the run's ids and the stored key column
    # is only scanned, never shuffled.
    already = seen.join(fresh.select("review_id").distinct(), "review_id", "left_semi")
    status = prepare.review_status(fresh, dimension).join(already, "review_id", "left_anti")
    status = status.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_run(
            {"interactions": prepare.valid_interactions(status),
             "review_quarantine": prepare.quarantined(status)},
            {"interactions": interactions_dir, "review_quarantine": quarantine_dir},
            table_root, last + 1, {"cutoff": cutoff.isoformat()},
        )
    finally:
        status.unpersist()
    return True


def incremental_interactions(spark: SparkSession, table_root: str) -> DataFrame:
    """The interactions table as of the last committed run."""
    return read_runs(spark, f"{table_root}/interactions", table_root, INTERACTIONS_SCHEMA)


def review_incremental_load(spark: SparkSession, source_dir: str,
                            cutoffs: list[dt.datetime] | None = None) -> DataFrame:
    """Load all reviews in runs cut at ``cutoffs`` (default: every 90 days
    back from the latest load), and return the interactions table.
    """
    t = ShopTables(spark, source_dir)
    table_root = f"{warehouse(spark, source_dir)}/incremental_reviews"
    if cutoffs is None:
        bounds = t.reviews.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi"))
        lo, hi = bounds.first()
        cutoffs = [] if hi is None else [hi]
        while cutoffs and cutoffs[0] - lo > dt.timedelta(days=90):
            cutoffs.insert(0, cutoffs[0] - dt.timedelta(days=90))
    for cutoff in cutoffs:
        incremental_review_run(spark, t.reviews, t.dimension, table_root, cutoff)
    return incremental_interactions(spark, table_root)
