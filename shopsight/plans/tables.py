"""Lazily built inputs shared by the jobs of one run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import prepare, ranking
from shopsight.operators.joins import hot_keys
from shopsight.sources import read_table

# Reference day for recency and date backfill.
AS_OF = dt.date(2025, 1, 1)


def output_root(spark: SparkSession) -> str:
    """Shared folder for published tables and stream checkpoints.

    Taken from the session's ``spark.checkpoint.dir``, which on a cluster
    names storage that every executor and the driver can reach.  Only a
    single-machine session (``local`` master) without the setting gets a
    fresh private folder, since there every task shares one disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="shopsight-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job``."""
    return f"{output_root(spark)}/shopsight/{job}/{uuid.uuid4().hex}"


class ShopTables:
    """Raw tables and the cleaned tables derived from them.

    Every attribute is a lazy DataFrame; nothing is read or computed until
    a job runs an action.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.fmt = fmt
        self.source_dir = source_dir
        output_root(spark)
        # Python workers on this machine import the package from where it was imported here.
        home = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        spark.sparkContext.environment.setdefault("PYTHONPATH", home)

    @cached_property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "products", self.fmt)

    @cached_property
    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "reviews", self.fmt)

    @cached_property
    def click_log(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "click_log", self.fmt)

    @cached_property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "shopper_requests", self.fmt)

    @cached_property
    def dimension(self) -> DataFrame:
        return prepare.product_dimension(self.products)

    @cached_property
    def status(self) -> DataFrame:
        return prepare.review_status(self.reviews, self.dimension)

    @cached_property
    def interactions(self) -> DataFrame:
        return prepare.valid_interactions(self.status)

    @cached_property
    def rated(self) -> DataFrame:
        """Distinct reviews with a valid rating, before the catalog check."""
        return prepare.rated_reviews(self.reviews)

    @cached_property
    def rollup(self) -> DataFrame:
        """Valid interactions rolled up per catalog product."""
        return prepare.product_rollup(self.rated, self.dimension)

    @cached_property
    def hot_products(self) -> DataFrame:
        """Products holding at least 0.1% of raw reviews (a column scan)."""
        return hot_keys(self.reviews.select("product_id"), "product_id", 0.001)

    @cached_property
    def hot_users(self) -> DataFrame:
        """Customers holding at least 0.1% of raw reviews (a column scan)."""
        return hot_keys(self.reviews.select("user_id"), "user_id", 0.001)

    @cached_property
    def customers(self) -> DataFrame:
        return ranking.known_customers(self.reviews, self.click_log, self.requests)

    @cached_property
    def anchors(self) -> DataFrame:
        """One anchor row per customer, materialized once in the shared
        checkpoint folder: most jobs read it several times (hot-key counts,
        joins), and recomputing it means re-reading three tables."""
        return ranking.anchor_products(self.interactions, self.customers).checkpoint(eager=True)

    @cached_property
    def buyer_anchors(self) -> DataFrame:
        """Anchors of the customers with valid interactions only, for lists
        that others do not get; reads neither clicks nor requests."""
        buyers = self.interactions.select("user_id").filter("user_id is not null").distinct()
        return ranking.anchor_products(self.interactions, buyers).checkpoint(eager=True)
