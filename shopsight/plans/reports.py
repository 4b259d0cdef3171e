"""Batch reports over the cleaned interactions, one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import aggregates, comparison, content, embeddings, encoding, prepare, ranking
from shopsight.plans.tables import AS_OF, ShopTables, output_root
from shopsight.sources import read_table


def complete_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog products with category, brand and price all known."""
    return prepare.complete_products(ShopTables(spark, source_dir).dimension)


def fill_interaction_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interaction dates with missing ones backfilled from the review_id."""
    return prepare.fill_interaction_date(ShopTables(spark, source_dir).interactions, AS_OF)


def product_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog name of every product id seen in reviews."""
    t = ShopTables(spark, source_dir)
    return prepare.product_lookup(t.reviews, t.dimension)


def interaction_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of valid interactions, summed from the per-product rollup."""
    return aggregates.rollup_count(ShopTables(spark, source_dir).rollup)


def distinct_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with at least one valid interaction."""
    return aggregates.distinct_users(ShopTables(spark, source_dir).interactions)


def category_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interactions and share per category, from the per-product rollup."""
    return aggregates.category_shares(ShopTables(spark, source_dir).rollup)


def monthly_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interactions per calendar month."""
    return aggregates.monthly_interactions(ShopTables(spark, source_dir).interactions)


def product_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating, price and review count per reviewed product."""
    return aggregates.rollup_stats(ShopTables(spark, source_dir).rollup)


def item_norms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Euclidean norm of each product's ratings."""
    return aggregates.rollup_norms(ShopTables(spark, source_dir).rollup)


def co_rated_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five products per reviewed one that the same customers rated most alike."""
    t = ShopTables(spark, source_dir)
    return comparison.co_rated_products(t.interactions, hot_products=t.hot_products)


def user_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products each customer has bought."""
    return aggregates.user_baskets(ShopTables(spark, source_dir).interactions)


def order_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought together in each order."""
    return aggregates.order_baskets(ShopTables(spark, source_dir).interactions)


def review_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's reviewed products in time order."""
    return aggregates.review_sequences(ShopTables(spark, source_dir).interactions)


def rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return aggregates.rfm(ShopTables(spark, source_dir).interactions, AS_OF)


def top_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 most active customers."""
    return ranking.top_users(ShopTables(spark, source_dir).interactions, k=100)


def trending_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most interacted-with products with catalog attributes."""
    t = ShopTables(spark, source_dir)
    return ranking.trending_products(t.interactions, t.dimension, k=5, rollup=t.rollup)


def cheapest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three lowest-priced catalog products."""
    return ranking.cheapest_products(ShopTables(spark, source_dir).dimension, k=3)


def anchor_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every known customer's anchor product."""
    return ShopTables(spark, source_dir).anchors


def encode_user_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense customer codes, most active first."""
    return encoding.encode_user_ids(ShopTables(spark, source_dir).interactions)


def encode_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense product codes, most reviewed first."""
    return encoding.encode_product_ids(ShopTables(spark, source_dir).interactions)


def encode_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category and brand codes of complete products."""
    dim = ShopTables(spark, source_dir).dimension
    return encoding.encode_attributes(prepare.complete_products(dim))


def interaction_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coded rating triples for factorization."""
    t = ShopTables(spark, source_dir)
    inter = t.interactions
    return encoding.interaction_matrix(
        inter, encoding.encode_user_ids(inter), encoding.encode_product_ids(inter),
        t.hot_users, t.hot_products,
    )


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable 80/20 split of valid reviews by customer-product pair."""
    return encoding.train_test_split(ShopTables(spark, source_dir).interactions)


def same_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five other products in each customer's anchor category."""
    t = ShopTables(spark, source_dir)
    return content.same_category(t.dimension, t.buyer_anchors)


def same_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five other products of each customer's anchor brand."""
    t = ShopTables(spark, source_dir)
    return content.same_brand(t.dimension, t.buyer_anchors)


def cosine_similar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five most similar complete products for every anchor product."""
    t = ShopTables(spark, source_dir)
    complete = prepare.complete_products(t.dimension).checkpoint(eager=True)
    return content.cosine_similar(complete, encoding.encode_attributes(complete), t.anchors)


def house_catalog_similar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five most similar products for every complete product of the partner's catalog."""
    output_root(spark)
    catalog = prepare.product_dimension(read_table(spark, source_dir, "house_catalog"))
    complete = prepare.complete_products(catalog).checkpoint(eager=True)
    return content.cosine_similar(complete, encoding.encode_attributes(complete), complete)


def purchase_day_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid purchase with the price that was listed on its day."""
    t = ShopTables(spark, source_dir)
    return prepare.purchase_day_prices(t.interactions, t.products, t.hot_products)


def click_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's visits: clicks at most 30 minutes apart."""
    return embeddings.click_sessions(embeddings.distinct_events(ShopTables(spark, source_dir).click_log))
