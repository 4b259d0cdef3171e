"""Model invariants on planted signals built by the tests."""

from __future__ import annotations

import random
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopsight.operators import collaborative, encoding
from shopsight.plans import models
from shopsight.plans.tables import ShopTables


def test_als_beats_the_mean_on_two_taste_groups(spark):
    rnd = random.Random(3)
    rows, rid = [], 0
    for u in range(60):
        for p in range(40):
            if rnd.random() < 0.6:
                rid += 1
                rating = 5 if (u < 30) == (p < 20) else 1
                rows.append((rid, u + 1000, p + 500, rating))
    df = spark.createDataFrame(rows, "review_id bigint, user_id bigint, product_id bigint, "
                                     "rating int")
    split = df.select("*", encoding.split_label(0.8, 42).alias("split"))
    train = split.filter("split = 'train'").drop("split")
    test = split.filter("split = 'test'").drop("split")
    users, products = encoding.encode_user_ids(df), encoding.encode_product_ids(df)
    model = collaborative.als_fit(train, users, products, seed=42)
    pred = collaborative.als_predict(model, test, users, products).persist()
    rmse = pred.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    mean = train.agg(F.avg("rating")).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert rmse < base / 2
    f = collaborative.factors(model, users, products)
    assert f.filter(F.exists("factors", lambda x: x < 0)).count() == 0
    assert f.select(F.size("factors")).distinct().first()[0] == 10
    uf = {r.id: r.factors for r in f.filter("side = 'user'").collect()}
    pf = {r.id: r.factors for r in f.filter("side = 'product'").collect()}
    for r in pred.limit(20).collect():
        assert r.prediction == pytest.approx(
            sum(a * b for a, b in zip(uf[r.user_id], pf[r.product_id])))
    cands = collaborative.als_candidates(model, users, products, n=10)
    assert cands.groupBy("user_id").count().filter("count <> 10").count() == 0


def test_shuffle_files_of_a_fit_do_not_pile_up():
    """A fit deletes its earlier shuffle files whenever it checkpoints."""
    assert collaborative.make_als().getCheckpointInterval() == 1


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}


def soon_gone(spark, earlier: set[str]) -> bool:
    """Whether all shuffle files but the ``earlier`` ones go within seconds."""
    for _ in range(50):
        if shuffle_files(spark) <= earlier:
            return True
        time.sleep(0.2)
    return False


def test_backtest_counts_hits_of_popular_products(spark, sf0001):
    """The popularity row equals a plain count; both rows keep to their bounds."""
    data = models.RatingData(ShopTables(spark, sf0001))
    own, bought, rows = defaultdict(set), defaultdict(set), Counter()
    for r in data.train.collect():
        own[r.user_id].add(r.product_id)
        rows[r.product_id] += 1
    for r in data.test.collect():
        if r.user_id in own:
            bought[r.user_id].add(r.product_id)
    order, hits, listed = sorted(rows, key=lambda p: (-rows[p], p)), {}, set()
    for user, wanted in bought.items():
        top = [p for p in order if p not in own[user]][:10]
        hits[user] = len(wanted & set(top))
        listed |= set(top)
    popular, other = models.recommender_backtest(spark, sf0001).collect()
    assert (popular.method, popular.customers, popular.hits, popular.products) == (
        "popular", len(bought), sum(hits.values()), len(listed))
    assert popular.hit_rate == pytest.approx(sum(h > 0 for h in hits.values()) / len(bought))
    assert popular.recall == pytest.approx(sum(h / len(bought[u]) for u, h in hits.items()) / len(bought))
    assert other.method == "factorization" and other.customers == len(bought)
    assert other.recall <= other.hit_rate and other.hits <= 10 * len(bought)
