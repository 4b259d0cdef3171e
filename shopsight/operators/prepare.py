"""Catalog dimension, review validation and enrichment.

Raw listings repeat products and raw reviews arrive more than once, so
every downstream job starts here: one dimension row per product, one row
per review, invalid reviews set aside with a reason, valid ones joined to
their catalog attributes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions import key_hash
from shopsight.operators.joins import hot_keys, join_dimension

DIMENSION_COLUMNS = ["product_id", "product_name", "category", "brand", "price"]
INTERACTION_COLUMNS = [
    "review_id", "user_id", "product_id", "order_id", "rating", "interaction_date",
    "product_name", "category", "brand", "price",
]
# Name shown for a product id that the catalog does not know.
MISSING_PRODUCT_NAME = "Sản phẩm mục tiêu"


def product_dimension(products: DataFrame) -> DataFrame:
    """One row per product_id: the smallest (name, category, brand, price).

    Fields compare in that order, strings by code point, a null before any
    value, so the survivor does not depend on file or partition order.
    Values are kept exactly as stored.  ``min`` over a struct is a partial
    aggregate: each task reduces its own rows before the shuffle.
    """
    best = F.min(F.struct("product_name", "category", "brand", "price")).alias("best")
    return products.groupBy("product_id").agg(best).select("product_id", "best.*")


def complete_products(dimension: DataFrame) -> DataFrame:
    """Dimension rows whose category, brand and price are all present.

    Empty strings and a price of 0.0 count as present.
    """
    return dimension.filter(
        F.col("category").isNotNull() & F.col("brand").isNotNull() & F.col("price").isNotNull()
    )


def review_status(reviews: DataFrame, dimension: DataFrame, more: tuple[str, ...] = ()
                  ) -> DataFrame:
    """Each distinct review with its catalog attributes and rejection reason.

    Rows sharing a review_id are re-deliveries and count once.  ``reason``
    is null for a valid review, else the first of 'null_rating',
    'rating_out_of_range' and 'unknown_product' that applies.  The join to
    the dimension salts the hottest products (see :func:`join_dimension`),
    found by a one-column scan of the raw reviews, so a bestseller holding
    a tenth of all reviews does not land in one task.  ``more`` names further
    review columns to carry along.
    """
    distinct = reviews.select(
        "review_id", "user_id", "product_id", "order_id", "rating", "interaction_date", *more
    ).dropDuplicates(["review_id"])
    dim = dimension.select(*DIMENSION_COLUMNS).withColumn("_known", F.lit(True))
    hot = hot_keys(reviews.select("product_id"), "product_id", 0.001)
    joined = join_dimension(distinct, dim, "product_id", how="left", hot=hot)
    reason = (
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~F.col("rating").between(1, 5), F.lit("rating_out_of_range"))
        .when(F.col("_known").isNull(), F.lit("unknown_product"))
    )
    return joined.withColumn("reason", reason).drop("_known")


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct reviews with a rating from 1 to 5, before the catalog check.

    Together with :func:`product_rollup` this serves per-product reports
    without joining every review row to the catalog.
    """
    return (
        reviews.select("review_id", "user_id", "product_id", "order_id", "rating",
                       "interaction_date")
        .dropDuplicates(["review_id"])
        .filter(F.col("rating").between(1, 5))
    )


def product_rollup(rated: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per catalog product with valid reviews: review count, rating sum and
    sum of squares, with its category and price.

    The reviews are aggregated per product before the join (partial
    aggregation inside each task), so the join sees one row per product and
    a bestseller's share of the reviews never meets a single task.
    """
    r = F.col("rating").cast("bigint")
    per = rated.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(r).alias("rating_sum"),
        F.sum(r * r).alias("rating_sq_sum"),
    )
    return per.join(dimension.select("product_id", "category", "price"), "product_id")


def valid_interactions(status: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """The interactions table: valid reviews with catalog attributes."""
    return status.filter(F.col("reason").isNull()).select(*INTERACTION_COLUMNS, *more)


def quarantined(status: DataFrame) -> DataFrame:
    """Rejected reviews, once each, with the rating as stored and the reason."""
    return status.filter(F.col("reason").isNotNull()).select(
        "review_id", "user_id", "product_id", "rating", "reason"
    )


def purchase_day_prices(interactions: DataFrame, products: DataFrame, hot: DataFrame) -> DataFrame:
    """Each interaction with the listing version in force on its day (UTC).

    That is the latest one listed before the day's end, or the earliest if
    all came later.  Rows listed at one moment count as one version, the
    smallest by name, category, brand and price.  Undated interactions get
    none.  A product's versions travel as one short list, so the reviews are
    joined once, with the products in ``hot`` salted.
    """
    versions = (
        products.filter(F.col("listed_at").isNotNull()).groupBy("product_id", "listed_at")
        .agg(F.min(F.struct("product_name", "category", "brand", "price")).alias("v"))
        .groupBy("product_id")
        .agg(F.array_sort(F.collect_list(F.struct("listed_at", "v.price"))).alias("versions"))
    )
    day_end = (F.unix_date("interaction_date").cast("bigint") + 1) * 86_400_000_000
    listed = F.filter("versions", lambda v: F.unix_micros(v["listed_at"]) < day_end)
    chosen = F.when(F.col("interaction_date").isNotNull(), F.coalesce(
        F.try_element_at(listed, F.lit(-1)), F.try_element_at("versions", F.lit(1))))
    rows = interactions.select("review_id", "user_id", "product_id", "interaction_date")
    return (join_dimension(rows, versions, "product_id", how="left", hot=hot)
            .withColumn("v", chosen)
            .select("review_id", "user_id", "product_id", "interaction_date", "v.listed_at", "v.price"))


def review_load(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Valid, enriched interactions from raw reviews and raw listings."""
    return valid_interactions(review_status(reviews, product_dimension(products)))


def fill_interaction_date(interactions: DataFrame, as_of: dt.date | str, days: int = 365,
                          seed: int = 42) -> DataFrame:
    """Backfill missing interaction dates repeatably.

    A null date becomes ``as_of`` minus (hash of seed and review_id mod
    ``days``) days; stored dates are kept.  ``filled`` marks backfilled rows.
    The offset depends only on the review_id, so reruns and retries agree.
    """
    offset = F.pmod(key_hash(seed, "review_id"), F.lit(days)).cast("int")
    filled_date = F.date_sub(F.lit(str(as_of)).cast("date"), offset)
    return interactions.select(
        "review_id",
        F.coalesce(F.col("interaction_date"), filled_date).alias("interaction_date"),
        F.col("interaction_date").isNull().alias("filled"),
    )


def product_lookup(reviews: DataFrame, dimension: DataFrame) -> DataFrame:
    """Catalog name of every product id seen in reviews, valid or not.

    Ids missing from the catalog get the placeholder name and found false.
    """
    ids = reviews.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    names = dimension.select("product_id", "product_name", F.lit(True).alias("found"))
    return ids.join(names, "product_id", "left").select(
        "product_id",
        F.when(F.col("found"), F.col("product_name"))
        .otherwise(F.lit(MISSING_PRODUCT_NAME))
        .alias("product_name"),
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
    )


# Reference SQL (DuckDB) for the tables above, over raw views ``products``
# and ``reviews``.  Shared common table expressions, then one query each.
DIMENSION_CTE = """
dimension AS (
  SELECT product_id, product_name, category, brand, price FROM (
    SELECT product_id, product_name, category, brand, price,
           row_number() OVER (PARTITION BY product_id
             ORDER BY product_name NULLS FIRST, category NULLS FIRST,
                      brand NULLS FIRST, price NULLS FIRST) AS rn
    FROM products) WHERE rn = 1)"""

REVIEW_STATUS_CTE = DIMENSION_CTE + """,
distinct_reviews AS (
  SELECT DISTINCT review_id, user_id, product_id, order_id, rating, interaction_date
  FROM reviews),
review_status AS (
  SELECT r.*, d.product_name, d.category, d.brand, d.price,
    CASE WHEN r.rating IS NULL THEN 'null_rating'
         WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
         WHEN d.product_id IS NULL THEN 'unknown_product' END AS reason
  FROM distinct_reviews r LEFT JOIN dimension d ON r.product_id = d.product_id)"""

INTERACTIONS_CTE = REVIEW_STATUS_CTE + """,
interactions AS (
  SELECT review_id, user_id, product_id, order_id, rating, interaction_date,
         product_name, category, brand, price
  FROM review_status WHERE reason IS NULL)"""

CATALOG_LOAD_SQL = f"WITH {DIMENSION_CTE} SELECT * FROM dimension"

COMPLETE_PRODUCTS_SQL = f"""WITH {DIMENSION_CTE}
SELECT * FROM dimension
WHERE category IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL"""

REVIEW_LOAD_SQL = f"WITH {INTERACTIONS_CTE} SELECT * FROM interactions"

REVIEW_QUARANTINE_SQL = f"""WITH {REVIEW_STATUS_CTE}
SELECT review_id, user_id, product_id, rating, reason
FROM review_status WHERE reason IS NOT NULL"""

FILL_INTERACTION_DATE_SQL = f"""WITH {INTERACTIONS_CTE}
SELECT review_id,
  coalesce(interaction_date, CAST(DATE '2025-01-01' - CAST(
    CAST('0x' || substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 8) AS BIGINT) % 365
    AS INTEGER) AS DATE)) AS interaction_date,
  interaction_date IS NULL AS filled
FROM interactions"""

PRODUCT_LOOKUP_SQL = f"""WITH {DIMENSION_CTE}
SELECT r.product_id, coalesce(d.product_name, '{MISSING_PRODUCT_NAME}') AS product_name,
       d.product_id IS NOT NULL AS found
FROM (SELECT DISTINCT product_id FROM reviews WHERE product_id IS NOT NULL) r
LEFT JOIN dimension d ON r.product_id = d.product_id"""

PURCHASE_DAY_PRICES_SQL = f"""WITH {INTERACTIONS_CTE},
versions AS (
  SELECT DISTINCT ON (product_id, listed_at) product_id, listed_at, price FROM products
  ORDER BY product_id, listed_at, product_name NULLS FIRST, category NULLS FIRST,
           brand NULLS FIRST, price NULLS FIRST)
SELECT i.review_id, i.user_id, i.product_id, i.interaction_date, v.listed_at, v.price
FROM interactions i LEFT JOIN versions v
  ON v.product_id = i.product_id AND i.interaction_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY i.review_id ORDER BY
  v.listed_at < i.interaction_date + INTERVAL 1 DAY DESC,
  CASE WHEN v.listed_at < i.interaction_date + INTERVAL 1 DAY THEN -epoch_us(v.listed_at)
       ELSE epoch_us(v.listed_at) END) = 1"""
