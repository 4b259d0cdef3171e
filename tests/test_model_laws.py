"""Laws the fitted models must satisfy on the sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopsight.operators import collaborative
from shopsight.plans import models
from shopsight.plans.tables import ShopTables
from tests.conftest import data_dir


def _cos(a: str, b: str):
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    def norm(c):
        return F.sqrt(F.aggregate(F.transform(c, lambda x: x * x), F.lit(0.0),
                                  lambda s, x: s + x))

    return dot / (norm(a) * norm(b))


def test_embeddings_group_categories(spark):
    source = data_dir("sf0.01")
    t = ShopTables(spark, source)
    vectors = models.product_embeddings(spark, source)
    assert vectors.filter(F.size("vector") != 50).count() == 0
    tagged = vectors.join(
        t.dimension.select(F.col("product_id").cast("string").alias("word"), "category"), "word")
    a, b = tagged.alias("a"), tagged.alias("b")
    pairs = a.join(b, F.col("a.word") < F.col("b.word")).filter(
        F.col("a.category").isNotNull() & F.col("b.category").isNotNull())
    means = dict(pairs.groupBy((F.col("a.category") == F.col("b.category")).alias("same"))
                 .agg(F.avg(_cos("a.vector", "b.vector"))).collect())
    assert means[True] > means[False]


def test_als_training_error_beats_product_means(spark):
    t = ShopTables(spark, data_dir("sf0.01"))
    data = models.RatingData(t)
    model = data.fit()
    fitted = collaborative.als_predict(model, data.train, data.users, data.products)
    err = F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))
    train_rmse = fitted.agg(err).first()[0]
    means = data.train.groupBy("product_id").agg(F.avg("rating").alias("prediction"))
    base = data.train.join(means, "product_id").agg(err).first()[0]
    assert train_rmse < base


def test_kmeans_members_nearest_own_centre(spark):
    source = data_dir("sf0.01")
    clusters = models.kmeans_segments(spark, source)
    scaled = models.scale_features(spark, source)
    z = ["recency_z", "frequency_z", "monetary_z"]
    points = scaled.join(clusters.select("user_id", "cluster"), "user_id").persist()
    centres = points.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in z]).collect()
    assert 2 <= len(centres) <= 3
    for row in points.collect():
        dist = {c.cluster: sum((row[k] - c[k]) ** 2 for k in z) for c in centres}
        assert dist[row.cluster] <= min(dist.values()) * (1 + 1e-6) + 1e-12
    points.unpersist()
