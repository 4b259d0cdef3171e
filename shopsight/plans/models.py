"""Model queries: factorization, segmentation, embeddings and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import (
    aggregates,
    collaborative,
    embeddings,
    encoding,
    evaluation,
    routing,
    segments,
)
from shopsight.plans.tables import AS_OF, ShopTables
from shopsight.sources import read_latest, write_version

# Default factorization settings: rank, regularization, iterations.
ALS_RANK, ALS_REG, ALS_ITERS = 10, 0.15, 10
SEED = 42


class RatingData:
    """Codes, split and training rows shared by the factorization queries."""

    def __init__(self, t: ShopTables):
        # The rating columns are read by both encoders, the split and the
        # hot-key counts, so they are materialized once.
        inter = t.interactions.select("review_id", "user_id", "product_id", "rating").checkpoint(
            eager=True)
        self.hot_users, self.hot_products = t.hot_users, t.hot_products
        self.users = encoding.encode_user_ids(inter)
        self.products = encoding.encode_product_ids(inter)
        rows = inter.select("review_id", "user_id", "product_id", "rating",
                            encoding.split_label(0.8, SEED).alias("split"))
        self.train = rows.filter(F.col("split") == "train").drop("split")
        self.test = rows.filter(F.col("split") == "test").drop("split")

    def fit(self, rank=ALS_RANK, reg=ALS_REG, iters=ALS_ITERS, seed=SEED):
        return collaborative.als_fit(self.train, self.users, self.products, rank, reg, iters,
                                     seed, self.hot_users, self.hot_products)


def als_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Factor lists of every trained customer and product."""
    data = RatingData(ShopTables(spark, source_dir))
    return collaborative.factors(data.fit(), data.users, data.products)


def als_predict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted ratings of the warm held-out reviews."""
    data = RatingData(ShopTables(spark, source_dir))
    return collaborative.als_predict(data.fit(), data.test, data.users, data.products,
                                     data.hot_users, data.hot_products)


def als_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best products per trained customer."""
    data = RatingData(ShopTables(spark, source_dir))
    return collaborative.als_candidates(data.fit(), data.users, data.products, n=10)


def recommender_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out purchases that the factorization and mere popularity foresee.

    Both list ten products of the training rows that the customer has none of
    there.  Popularity is a factorization with one factor: the number of rows.
    """
    data = RatingData(ShopTables(spark, source_dir))
    owned = data.train.select("user_id", "product_id").distinct().checkpoint()
    bought = data.test.select("user_id", "product_id").distinct().join(
        owned.select("user_id").distinct(), "user_id", "left_semi").checkpoint()
    customers = bought.select("user_id").distinct()
    people = customers.join(owned.groupBy("user_id").agg(F.collect_set("product_id").alias("owned")), "user_id").select(
        "user_id", F.array(F.lit(1.0)).alias("factors"), "owned")
    items = data.train.groupBy("product_id").agg(F.array(F.count("*").cast("double")).alias("factors"))
    lists = {"popular": collaborative.top_products(people, items),
             "factorization": collaborative.als_candidates(
                 data.fit(), data.users, data.products, customers=customers,
                 owned=owned.join(customers, "user_id", "left_semi"))}
    popular, factorization = (evaluation.hit_report(name, found, bought) for name, found in lists.items())
    return popular.union(factorization)


def als_tune(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation RMSE over the eighteen-point grid."""
    data = RatingData(ShopTables(spark, source_dir))
    table, _, _ = collaborative.als_tune(data.train, data.users, data.products, seed=SEED,
                                         hot_users=data.hot_users,
                                         hot_products=data.hot_products)
    return table


def _rfm(t: ShopTables) -> DataFrame:
    """RFM values, one row per customer, materialized once for the
    moments, the clustering and the join back to unscaled values."""
    return aggregates.rfm(t.interactions, AS_OF).checkpoint(eager=True)


def scale_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardized recency, frequency and monetary value."""
    return segments.scale_features(_rfm(ShopTables(spark, source_dir)))


def kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three k-means clusters of customers on standardized RFM."""
    t = ShopTables(spark, source_dir)
    rfm = _rfm(t)
    return segments.kmeans_segments(segments.scale_features(rfm), rfm, k=3, seed=SEED)


def segment_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every customer's RFM figures and segment name.

    Customers with a null feature are not clustered and get segment null.
    """
    from shopsight.plans.loads import warehouse

    t = ShopTables(spark, source_dir)
    rfm = _rfm(t).persist()
    clusters = segments.kmeans_segments(segments.scale_features(rfm), rfm, k=3, seed=SEED)
    labels = segments.label_segments(clusters)
    named = clusters.join(F.broadcast(labels.select("cluster", "segment")), "cluster")
    table = rfm.join(named.select("user_id", "segment"), "user_id", "left").select(
        "user_id", "recency", "frequency", "monetary", "segment"
    )
    path = f"{warehouse(spark, source_dir)}/customer_segments"
    write_version(table, path)
    rfm.unpersist()
    return read_latest(spark, path)


def click_sequence_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish each customer's time-ordered click sequence."""
    from shopsight.plans.loads import warehouse

    t = ShopTables(spark, source_dir)
    seqs = embeddings.click_sequences(embeddings.distinct_events(t.click_log))
    path = f"{warehouse(spark, source_dir)}/click_sequences"
    write_version(seqs, path)
    return read_latest(spark, path)


def embedding_sentences(t: ShopTables) -> DataFrame:
    """Click sequences, or review sequences when the click log has none."""
    clicks = embeddings.click_sequences(embeddings.distinct_events(t.click_log))
    if clicks.isEmpty():
        reviews = aggregates.review_sequences(t.interactions)
        return reviews.select("user_id", F.col("sequence").alias("click_sequence"))
    return clicks


def product_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 50-number vector per product learned from click sequences."""
    sentences = embedding_sentences(ShopTables(spark, source_dir))
    _, vectors = embeddings.product_embeddings(sentences, size=50, min_count=1, iters=5, seed=SEED)
    return vectors


def vocabulary_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of products the embedding can represent."""
    return embeddings.vocabulary_size(ShopTables(spark, source_dir).click_log)


def classify_intent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cheap, trending or personal intent of each shopper request."""
    return routing.classify_intent(ShopTables(spark, source_dir).requests)
