"""Dense codes for ids and attributes, rating triples and the holdout split.

Codes follow frequency: 0 for the most frequent value, ties broken by the
value's text in code-point order.  The codes are assigned without moving
all rows into one partition: rows are range-partitioned by the code order,
each partition numbers its own rows, and a small table of per-partition
counts turns local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions import key_hash
from shopsight.operators.joins import join_dimension
from shopsight.operators.prepare import DIMENSION_CTE, INTERACTIONS_CTE


def ordered_codes(df: DataFrame, order: list[Column], code: str) -> DataFrame:
    """Add ``code``: the 0-based position of each row in ``order``.

    ``order`` must be a strict total order on the rows.  Rows are range
    partitioned and sorted by it, numbered within each partition, and
    shifted by the running total of the earlier partitions' sizes.  The
    numbered rows are checkpointed first so the counts and the rows come
    from one materialization, even if a task is retried.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    sizes = numbered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    offsets = sizes.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(code, (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("int"))
        .drop("_part", "_mono", "_first", "_offset")
    )


def frequency_codes(df: DataFrame, key: str, code: str, count_name: str = "interactions"
                    ) -> DataFrame:
    """One row per distinct non-null ``key`` with its row count and code.

    Most frequent first; ties by the key's text ascending, so "10" comes
    before "2" for numeric ids.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    order = [F.col(count_name).desc(), F.col(key).cast("string").asc()]
    return ordered_codes(counts, order, code).select(key, code, count_name)


def encode_user_ids(interactions: DataFrame) -> DataFrame:
    """Dense code per customer, most active first."""
    return frequency_codes(interactions, "user_id", "user_idx")


def encode_product_ids(interactions: DataFrame) -> DataFrame:
    """Dense code per reviewed product, most reviewed first; also the
    code-to-id mapping used to decode model output."""
    return frequency_codes(interactions, "product_id", "product_idx")


def encode_attributes(complete: DataFrame) -> DataFrame:
    """Frequency codes of category and brand for each complete product.

    Both dictionaries are fitted on the given products, independently.
    """
    cats = frequency_codes(complete, "category", "category_idx", "_n").drop("_n")
    brands = frequency_codes(complete, "brand", "brand_idx", "_n").drop("_n")
    return (
        join_dimension(join_dimension(complete, cats, "category"), brands, "brand")
        .select("product_id", "category_idx", "brand_idx")
    )


def interaction_matrix(interactions: DataFrame, users: DataFrame, products: DataFrame,
                       hot_users: DataFrame | None = None,
                       hot_products: DataFrame | None = None) -> DataFrame:
    """Coded (user, product, rating) triples, one per interaction.

    Both joins salt hot keys, since one product and a few customers hold a
    large share of the rows; the hot keys may be passed in when known.
    """
    coded = join_dimension(
        interactions.select("review_id", "user_id", "product_id", "rating"),
        users.select("user_id", "user_idx"), "user_id", hot=hot_users,
    )
    coded = join_dimension(coded, products.select("product_id", "product_idx"), "product_id",
                           hot=hot_products)
    return coded.select("review_id", "user_idx", "product_idx", "rating")


def split_label(train_share: float = 0.8, seed: int = 42) -> Column:
    """'train' or 'test' from a hash of (user_id, product_id)."""
    h = key_hash(seed, "user_id", "product_id")
    return F.when(h / F.lit(4294967296.0) < F.lit(train_share), "train").otherwise("test")


def train_test_split(interactions: DataFrame, train_share: float = 0.8, seed: int = 42
                     ) -> DataFrame:
    """Label each interaction 'train' or 'test' by a hash of the pair.

    All reviews of a customer-product pair share a split, and the result
    does not depend on partitioning or order.
    """
    return interactions.select("review_id", "user_id", "product_id",
                               split_label(train_share, seed).alias("split"))


def _codes_sql(source: str, key: str, code: str, count_name: str) -> str:
    return f"""SELECT {key}, CAST(row_number() OVER (
    ORDER BY {count_name} DESC, CAST({key} AS VARCHAR)) - 1 AS INTEGER) AS {code}, {count_name}
  FROM (SELECT {key}, CAST(count(*) AS BIGINT) AS {count_name} FROM {source}
        WHERE {key} IS NOT NULL GROUP BY {key})"""


ENCODE_USER_IDS_SQL = f"WITH {INTERACTIONS_CTE} " + _codes_sql(
    "interactions", "user_id", "user_idx", "interactions")

ENCODE_PRODUCT_IDS_SQL = f"WITH {INTERACTIONS_CTE} " + _codes_sql(
    "interactions", "product_id", "product_idx", "interactions")

ATTRIBUTE_CODES_PARTS = f"""
complete AS (SELECT * FROM dimension
             WHERE category IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL),
cat_codes AS ({_codes_sql("complete", "category", "category_idx", "n")}),
brand_codes AS ({_codes_sql("complete", "brand", "brand_idx", "n")}),
attribute_codes AS (
  SELECT c.product_id, k.category_idx, b.brand_idx, c.price
  FROM complete c JOIN cat_codes k USING (category) JOIN brand_codes b USING (brand))"""

ATTRIBUTE_CODES_CTE = DIMENSION_CTE + "," + ATTRIBUTE_CODES_PARTS

ENCODE_ATTRIBUTES_SQL = f"""WITH {ATTRIBUTE_CODES_CTE}
SELECT product_id, category_idx, brand_idx FROM attribute_codes"""

INTERACTION_MATRIX_SQL = f"""WITH {INTERACTIONS_CTE},
users AS ({_codes_sql("interactions", "user_id", "user_idx", "interactions")}),
items AS ({_codes_sql("interactions", "product_id", "product_idx", "interactions")})
SELECT i.review_id, u.user_idx, p.product_idx, i.rating
FROM interactions i JOIN users u USING (user_id) JOIN items p USING (product_id)"""

SPLIT_CTE = INTERACTIONS_CTE + """,
split AS (
  SELECT review_id, user_id, product_id, rating,
    CASE WHEN CAST('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':' ||
              CAST(product_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 < 0.8
         THEN 'train' ELSE 'test' END AS split
  FROM interactions)"""

TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT review_id, user_id, product_id, split FROM split"
