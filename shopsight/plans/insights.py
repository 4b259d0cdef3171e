"""Basket rules and distribution statistics, one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import aggregates, baskets, statistics
from shopsight.plans.tables import ShopTables


def order_basket_model(t: ShopTables):
    """FP-Growth over order baskets at support 0.0005 with a floor of 2."""
    model, _, _ = baskets.fit_fp_growth(aggregates.order_baskets(t.interactions),
                                        min_support=0.0005, min_count=2)
    return model


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sets bought together in enough orders."""
    return baskets.frequent_itemsets(order_basket_model(ShopTables(spark, source_dir)))


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules with confidence, lift and support over order baskets."""
    return baskets.association_rules(order_basket_model(ShopTables(spark, source_dir)))


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five strongest shop-wide bought-together rules."""
    t = ShopTables(spark, source_dir)
    return baskets.bought_together(baskets.association_rules(order_basket_model(t)), t.dimension)


def bought_together_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anchor-category suggestions used only when no rule exists."""
    t = ShopTables(spark, source_dir)
    rules = baskets.association_rules(order_basket_model(t))
    return baskets.bought_together_fallback(rules, t.dimension, t.anchors)


def average_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean lift of all mined rules."""
    t = ShopTables(spark, source_dir)
    return baskets.average_lift(baskets.association_rules(order_basket_model(t)))


def _stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product statistics, materialized once: quartiles, fences and
    moments each read them again, and the table has one row per product."""
    t = ShopTables(spark, source_dir)
    return aggregates.rollup_stats(t.rollup).checkpoint(eager=True)


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlations of mean rating, price and review count."""
    return statistics.correlation_matrix(_stats(spark, source_dir))


def histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating in fifteen equal-width bins."""
    return statistics.histogram(_stats(spark, source_dir), "avg_rating", 15)


def box_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles and whiskers of mean rating and price."""
    return statistics.box_summary(_stats(spark, source_dir))


def approx_box_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles and whiskers with 0.1% rank error."""
    return statistics.approx_box_summary(_stats(spark, source_dir))


def outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products outside the box fences in price or review count."""
    return statistics.outliers(_stats(spark, source_dir))


def density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kernel density of prices on a 100-point grid."""
    return statistics.density(_stats(spark, source_dir), "price", 100)


def sample_n(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable sample of 1000 reviewed products."""
    return statistics.sample_n(_stats(spark, source_dir), "product_id", 1000, 42)


def systematic_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every k-th sorted price, at most 1000."""
    return statistics.systematic_sample(_stats(spark, source_dir), "price", 1000)


def qq_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normal Q-Q points of the systematic price sample."""
    return statistics.qq_points(statistics.systematic_sample(_stats(spark, source_dir)))


def pp_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normal P-P points of the systematic price sample."""
    return statistics.pp_points(statistics.systematic_sample(_stats(spark, source_dir)))
