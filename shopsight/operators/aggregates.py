"""Grouped aggregates over the interactions table.

All counts and sums are partial aggregates, so a product or customer that
holds a large share of the rows is reduced inside each task before the
shuffle.  Ordered sequences are built in two levels (time chunks, then
customers) so that sorting a busy customer's history is spread over many
tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.operators.joins import with_scalars
from shopsight.operators.prepare import INTERACTIONS_CTE


def interaction_count(interactions: DataFrame) -> DataFrame:
    """One row: the number of valid interactions."""
    return interactions.agg(F.count(F.lit(1)).alias("interactions"))


def distinct_users(interactions: DataFrame) -> DataFrame:
    """Customers with at least one valid interaction, with their count."""
    return interactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("interactions"))


def category_distribution(interactions: DataFrame) -> DataFrame:
    """Interactions per category as stored (null is its own row) and share.

    The share's denominator is summed from the grouped result, one row per
    category, so the table itself is aggregated once.
    """
    counts = interactions.groupBy("category").agg(F.count(F.lit(1)).alias("interactions"))
    return _with_share(counts)


def category_shares(rollup: DataFrame) -> DataFrame:
    """:func:`category_distribution` from a per-product rollup."""
    counts = rollup.groupBy("category").agg(F.sum("reviews").alias("interactions"))
    return _with_share(counts)


def _with_share(counts: DataFrame) -> DataFrame:
    """Add each category's share of all interactions."""
    total = counts.agg(F.sum("interactions").alias("_total"))
    return with_scalars(counts, total).select(
        "category", "interactions", (F.col("interactions") / F.col("_total")).alias("share")
    )


def rollup_stats(rollup: DataFrame) -> DataFrame:
    """Mean rating, price and review count per product, from its rollup."""
    return rollup.select(
        "product_id",
        (F.col("rating_sum") / F.col("reviews")).cast("double").alias("avg_rating"),
        "price",
        F.col("reviews").alias("total_reviews"),
    )


def rollup_norms(rollup: DataFrame) -> DataFrame:
    """Euclidean norm of each product's ratings, repeats included, from its rollup."""
    return rollup.select("product_id",
                         F.sqrt(F.col("rating_sq_sum").cast("double")).alias("norm"))


def rollup_count(rollup: DataFrame) -> DataFrame:
    """:func:`interaction_count` from a per-product rollup."""
    return rollup.agg(F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint")
                      .alias("interactions"))


def monthly_interactions(interactions: DataFrame) -> DataFrame:
    """Interactions per calendar month, keyed 'YYYY-MM-01 00:00:00'.

    Null dates form one row with month null; empty months have no row.
    """
    month = F.date_format(F.date_trunc("month", F.col("interaction_date")), "yyyy-MM-dd HH:mm:ss")
    return interactions.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("interactions")
    )


def baskets(interactions: DataFrame, key: str) -> DataFrame:
    """Distinct products per ``key`` (a customer or an order), ascending.

    Pairs are made distinct first, so the per-key list is bounded by the
    catalog, not by how often a customer bought the same product.
    """
    pairs = interactions.select(key, "product_id").filter(F.col(key).isNotNull()).distinct()
    items = F.array_sort(F.collect_list("product_id"))
    return pairs.groupBy(key).agg(items.alias("items")).withColumn(
        "size", F.size("items").cast("int")
    )


def user_baskets(interactions: DataFrame) -> DataFrame:
    """Set of products each customer has ever bought."""
    return baskets(interactions, "user_id").select("user_id", "items", "size")


def order_baskets(interactions: DataFrame) -> DataFrame:
    """Set of products bought together in each order, with its customer."""
    users = interactions.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("user_id").alias("user_id")
    )
    return baskets(interactions, "order_id").join(users, "order_id").select(
        "order_id", "user_id", "items", "size"
    )


def ordered_sequences(df: DataFrame, group: str, order: list[Column], value: Column,
                      chunk: Column) -> DataFrame:
    """Per ``group``, the list of ``value`` sorted by ``order`` (all non-null).

    ``chunk`` must not decrease along ``order`` within a group (for example
    a time bucket).  Rows are first sorted within (group, chunk) pieces in
    parallel, then each group concatenates its sorted pieces, so no single
    task sorts a whole busy group.
    """
    keyed = df.select(
        F.col(group).alias("_g"),
        chunk.alias("_chunk"),
        F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], value.alias("_v")).alias("_e"),
    )
    pieces = keyed.groupBy("_g", "_chunk").agg(F.array_sort(F.collect_list("_e")).alias("_p"))
    whole = pieces.groupBy("_g").agg(
        F.array_sort(F.collect_list(F.struct("_chunk", "_p"))).alias("_ps")
    )
    flat = F.flatten(F.transform("_ps", lambda p: p["_p"]))
    return whole.select(
        F.col("_g").alias(group), F.transform(flat, lambda e: e["_v"]).alias("sequence")
    )


def review_sequences(interactions: DataFrame) -> DataFrame:
    """Each customer's reviewed products as decimal strings in time order.

    Ordered by interaction_date (null dates first), ties by review_id.
    """
    day = F.coalesce(
        F.datediff(F.col("interaction_date"), F.lit("1970-01-01").cast("date")),
        F.lit(-(2**31) + 1),
    )
    seqs = ordered_sequences(
        interactions, "user_id", [day, F.col("review_id")],
        F.col("product_id").cast("string"), F.floor(day / 31),
    )
    return seqs.select("user_id", "sequence", F.size("sequence").cast("int").alias("length"))


def rfm(interactions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Recency, frequency and monetary value per customer, as doubles.

    Recency is days from the latest dated interaction to ``as_of``;
    frequency counts interactions; monetary sums catalog prices exactly in
    cents (null prices skipped, null when none is known).
    """
    cents = F.col("price").cast("decimal(18,2)")
    return interactions.groupBy("user_id").agg(
        F.datediff(F.lit(str(as_of)).cast("date"), F.max("interaction_date"))
        .cast("double").alias("recency"),
        F.count(F.lit(1)).cast("double").alias("frequency"),
        F.sum(cents).cast("double").alias("monetary"),
    )


INTERACTION_COUNT_SQL = f"""WITH {INTERACTIONS_CTE}
SELECT CAST(count(*) AS BIGINT) AS interactions FROM interactions"""

DISTINCT_USERS_SQL = f"""WITH {INTERACTIONS_CTE}
SELECT user_id, CAST(count(*) AS BIGINT) AS interactions FROM interactions GROUP BY user_id"""

CATEGORY_DISTRIBUTION_SQL = f"""WITH {INTERACTIONS_CTE}
SELECT category, CAST(count(*) AS BIGINT) AS interactions,
       count(*) / (SELECT count(*) FROM interactions) AS share
FROM interactions GROUP BY category"""

MONTHLY_INTERACTIONS_SQL = f"""WITH {INTERACTIONS_CTE}
SELECT strftime(date_trunc('month', interaction_date), '%Y-%m-%d %H:%M:%S') AS month,
       CAST(count(*) AS BIGINT) AS interactions
FROM interactions GROUP BY 1"""

PRODUCT_STATS_SQL = f"""WITH {INTERACTIONS_CTE}
SELECT product_id, avg(rating)::DOUBLE AS avg_rating, max(price) AS price,
       CAST(count(*) AS BIGINT) AS total_reviews
FROM interactions GROUP BY product_id"""

ITEM_NORMS_SQL = f"""WITH {INTERACTIONS_CTE}
SELECT product_id, sqrt(sum(rating::DOUBLE * rating)) AS norm
FROM interactions GROUP BY product_id"""

USER_BASKETS_SQL = f"""WITH {INTERACTIONS_CTE}
SELECT user_id, list_sort(list(DISTINCT product_id)) AS items,
       CAST(count(DISTINCT product_id) AS INTEGER) AS size
FROM interactions GROUP BY user_id"""

ORDER_BASKETS_SQL = f"""WITH {INTERACTIONS_CTE}
SELECT order_id, min(user_id) AS user_id, list_sort(list(DISTINCT product_id)) AS items,
       CAST(count(DISTINCT product_id) AS INTEGER) AS size
FROM interactions WHERE order_id IS NOT NULL GROUP BY order_id"""

REVIEW_SEQUENCES_SQL = f"""WITH {INTERACTIONS_CTE}
SELECT user_id,
       list(CAST(product_id AS VARCHAR) ORDER BY interaction_date ASC NULLS FIRST, review_id)
         AS sequence,
       CAST(count(*) AS INTEGER) AS length
FROM interactions GROUP BY user_id"""

RFM_SQL = f"""WITH {INTERACTIONS_CTE}
SELECT user_id, CAST(DATE '2025-01-01' - max(interaction_date) AS DOUBLE) AS recency,
       CAST(count(*) AS DOUBLE) AS frequency,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS monetary
FROM interactions GROUP BY user_id"""
