"""Top-k reports and each customer's anchor product.

Global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own k best and only those
reach the final merge.  Ties are always broken by id so results repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.operators.joins import with_scalars
from shopsight.operators.prepare import DIMENSION_CTE, INTERACTIONS_CTE


def ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with ``rank`` 1..k.

    The window runs only over the k rows that survive the limit.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_users(interactions: DataFrame, k: int = 100) -> DataFrame:
    """The k most active customers, ties by user_id."""
    counts = interactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("interactions"))
    top = ranked_top(counts, [F.desc("interactions"), F.asc("user_id")], k)
    return top.select("rank", "user_id", "interactions")


def trending_products(interactions: DataFrame, dimension: DataFrame, k: int = 5,
                      rollup: DataFrame | None = None) -> DataFrame:
    """The k products with the most interactions, with catalog attributes.

    With a per-product ``rollup`` (see ``prepare.product_rollup``) the
    counts come from it instead of the interaction rows.
    """
    if rollup is not None:
        counts = rollup.select("product_id", F.col("reviews").alias("interactions"))
    else:
        counts = interactions.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("interactions"))
    top = ranked_top(counts, [F.desc("interactions"), F.asc("product_id")], k)
    return attach_attributes(top, dimension).select(
        "rank", "product_id", "interactions", "product_name", "brand", "category", "price"
    )


def attach_attributes(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left-join catalog attributes to a short list of product rows.

    The dimension is first cut to the listed ids by a semi join against a
    broadcast of the list, so only those few dimension rows are broadcast
    back, however large the catalog.
    """
    ids = F.broadcast(rows.select("product_id").distinct())
    attrs = dimension.join(ids, "product_id", "left_semi")
    return rows.join(F.broadcast(attrs), "product_id", "left")


def cheapest_products(dimension: DataFrame, k: int = 3) -> DataFrame:
    """The k lowest-priced products, null prices last, ties by id."""
    top = ranked_top(dimension, [F.asc_nulls_last("price"), F.asc("product_id")], k)
    return top.select("rank", "product_id", "product_name", "brand", "category", "price")


def known_customers(*frames: DataFrame) -> DataFrame:
    """Distinct non-null user_ids over all given tables."""
    ids = [f.select("user_id").filter(F.col("user_id").isNotNull()) for f in frames]
    out = ids[0]
    for other in ids[1:]:
        out = out.unionByName(other)
    return out.distinct()


def anchor_products(interactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's highest-rated product (ties by product_id) with its
    brand and category.

    The best row is a ``max`` over (rating, -product_id, ...) structs, a
    partial aggregate, so a busy customer costs no more than any other.
    Customers without interactions get the smallest reviewed product id,
    brand and category 'Unknown', rating null and has_history false.
    """
    best = interactions.groupBy("user_id").agg(
        F.max(
            F.struct(
                F.col("rating"), (-F.col("product_id")).alias("neg_id"),
                F.col("brand"), F.col("category"),
            )
        ).alias("best")
    )
    default = interactions.agg(F.min("product_id").alias("default_id"))
    has = F.col("best").isNotNull()
    return (
        with_scalars(customers.join(best, "user_id", "left"), default)
        .select(
            "user_id",
            F.when(has, -F.col("best.neg_id")).otherwise(F.col("default_id")).alias("product_id"),
            F.col("best.rating").alias("rating"),
            F.when(has, F.col("best.brand")).otherwise(F.lit("Unknown")).alias("brand"),
            F.when(has, F.col("best.category")).otherwise(F.lit("Unknown")).alias("category"),
            has.alias("has_history"),
        )
    )


TOP_USERS_SQL = f"""WITH {INTERACTIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, user_id) AS INTEGER) AS rank, user_id,
       cnt AS interactions
FROM (SELECT user_id, CAST(count(*) AS BIGINT) AS cnt FROM interactions GROUP BY user_id)
ORDER BY cnt DESC, user_id LIMIT 100"""

TRENDING_PRODUCTS_SQL = f"""WITH {INTERACTIONS_CTE},
counts AS (SELECT product_id, CAST(count(*) AS BIGINT) AS interactions
           FROM interactions GROUP BY product_id),
top AS (SELECT product_id, interactions,
               CAST(row_number() OVER (ORDER BY interactions DESC, product_id) AS INTEGER) AS rank
        FROM counts ORDER BY interactions DESC, product_id LIMIT 5)
SELECT t.rank, t.product_id, t.interactions, d.product_name, d.brand, d.category, d.price
FROM top t LEFT JOIN dimension d USING (product_id)"""

CHEAPEST_PRODUCTS_SQL = f"""WITH {DIMENSION_CTE}
SELECT CAST(row_number() OVER (ORDER BY price ASC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, product_name, brand, category, price
FROM dimension ORDER BY price ASC NULLS LAST, product_id LIMIT 3"""

CUSTOMERS_CTE = """
customers AS (
  SELECT user_id FROM reviews WHERE user_id IS NOT NULL
  UNION SELECT user_id FROM click_log WHERE user_id IS NOT NULL
  UNION SELECT user_id FROM shopper_requests WHERE user_id IS NOT NULL)"""

ANCHORS_CTE = INTERACTIONS_CTE + "," + CUSTOMERS_CTE + """,
best AS (
  SELECT user_id, product_id, rating, brand, category FROM (
    SELECT user_id, product_id, rating, brand, category,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, product_id) AS rn
    FROM interactions) WHERE rn = 1),
anchors AS (
  SELECT c.user_id,
         CASE WHEN b.user_id IS NOT NULL THEN b.product_id
              ELSE (SELECT min(product_id) FROM interactions) END AS product_id,
         b.rating,
         CASE WHEN b.user_id IS NOT NULL THEN b.brand ELSE 'Unknown' END AS brand,
         CASE WHEN b.user_id IS NOT NULL THEN b.category ELSE 'Unknown' END AS category,
         b.user_id IS NOT NULL AS has_history
  FROM customers c LEFT JOIN best b USING (user_id))"""

ANCHOR_PRODUCTS_SQL = f"WITH {ANCHORS_CTE} SELECT * FROM anchors"
