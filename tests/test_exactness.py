"""Ties, late copies, shared load times and rounding at the edges of the jobs."""

from __future__ import annotations

import datetime as dt
import tempfile
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopsight.operators.collaborative import als_candidates, fits_at_once, top_products
from shopsight.operators.comparison import best_pairs, co_rated_products, deal_out
from shopsight.operators.statistics import correlation_matrix
from shopsight.plans import loads
from shopsight.sources.schemas import CLICK_LOG_SCHEMA
from shopsight.streaming import jobs
from tests.compare import canonical
from tests.conftest import data_dir


class _Factors(SimpleNamespace):
    """Stands in for a fitted factorization; proposes like MLlib, ties in any order."""

    def recommendForAllUsers(self, n):
        users, items = self.userFactors.collect(), self.itemFactors.collect()
        rows = []
        for u in users:
            scored = sorted(items, key=lambda i: (-sum(a * b for a, b in zip(u.features, i.features)),
                                                  -i.id))
            rows.append((u.id, [(i.id, 0.0) for i in scored[:n]]))
        return self.userFactors.sparkSession.createDataFrame(
            rows, "user_idx int, recommendations array<struct<product_idx: int, rating: float>>")


def _candidates(spark, users, items, n=10):
    schema = "id int, features array<float>"
    model = _Factors(userFactors=spark.createDataFrame(list(users.items()), schema),
                     itemFactors=spark.createDataFrame(list(items.items()), schema))
    people = spark.createDataFrame([(u, u) for u in users], "user_idx int, user_id bigint")
    products = spark.createDataFrame([(i, i) for i in items], "product_idx int, product_id bigint")
    found = als_candidates(model, people, products, n=n).orderBy("user_id", "rank").collect()
    return {u: [r.product_id for r in found if r.user_id == u] for u in users}


def test_candidates_take_the_smallest_ids_of_many_ties(spark):
    got = _candidates(spark, {1: [1.0, 0.5], 2: [0.0, 0.0]}, {i: [1.0, 1.0] for i in range(1, 61)})
    assert got == {1: list(range(1, 11)), 2: list(range(1, 11))}


def test_candidates_fill_up_with_the_smallest_ids_that_score_nothing(spark):
    items = {i: [0.0, float(i)] for i in range(1, 41)} | {3: [1.0, 0.0], 50: [2.0, 0.0]}
    got = _candidates(spark, {1: [1.0, 0.0]}, items)
    assert got == {1: [50, 3, 1, 2, 4, 5, 6, 7, 8, 9]}


def test_a_click_copied_ten_days_later_counts_once(spark):
    landing, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-out-")
    at = dt.datetime(2024, 3, 1, 12)
    for days in (0, 10):
        spark.createDataFrame([(1, 7, 100, "view", at, at + dt.timedelta(days=days))],
                              CLICK_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        counts = jobs.click_stream_product_counts(spark, landing, out)
        assert [r.events for r in counts.collect()] == [1]


def _with_reviews(spark, change):
    """The small sample with ``change`` applied to its reviews."""
    source, copy = data_dir("sf0.001"), tempfile.mkdtemp(prefix="reviews-")
    for table in ("products", "click_log", "shopper_requests"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{copy}/{table}.parquet")
    change(spark.read.parquet(f"{source}/reviews.parquet")).write.parquet(f"{copy}/reviews.parquet")
    return copy


def test_incremental_load_of_one_shared_load_time(spark):
    at = F.timestamp_seconds(F.lit(1_700_000_000))
    source = _with_reviews(spark, lambda reviews: reviews.withColumn("loaded_at", at))
    first = canonical(loads.review_incremental_load(spark, source).collect())
    assert first == canonical(loads.review_load(spark, source).collect()) and first
    assert canonical(loads.review_incremental_load(spark, source).collect()) == first


def test_incremental_load_of_no_reviews(spark):
    source = _with_reviews(spark, lambda reviews: reviews.limit(0))
    assert loads.review_incremental_load(spark, source).collect() == []


def test_correlations_of_two_rows_stay_within_their_bounds(spark):
    for i in range(6):
        df = spark.createDataFrame([(0.1 * i, 3.3), (0.7, 0.1 + i)], "a double, b double")
        values = [r["corr"] for r in correlation_matrix(df, ("a", "b")).collect()]
        assert all(v is None or -1.0 <= v <= 1.0 for v in values)


def test_top_products_equal_all_scores(spark):
    rng = np.random.default_rng(2)
    people = rng.integers(0, 4, (40, 3)).astype(float)  # small whole numbers give many ties
    items = rng.integers(0, 4, (300, 3)).astype(float)
    owned = {u: [int(x) for x in rng.integers(0, 300, u)] for u in range(0, 40, 3)}
    frame = spark.createDataFrame([(u, v.tolist(), owned.get(u)) for u, v in enumerate(people)],
                                  "user_id bigint, factors array<double>, owned array<bigint>")
    catalog = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)],
                                    "product_id bigint, factors array<double>")
    want = []
    for u, scores in enumerate(people @ items.T):
        order = sorted((-s, i) for i, s in enumerate(scores) if i not in owned.get(u, []))[:10]
        want += [(u, rank, i, -s) for rank, (s, i) in enumerate(order, 1)]
    for slab_size in (16, 1000):
        assert sorted(map(tuple, top_products(frame, catalog, 10, slab_size).collect())) == want


def test_co_rated_products_do_not_depend_on_blocks(spark):
    rng = np.random.default_rng(4)
    rows = [(int(u), int(p), int(r)) for u, p, r in zip(
        rng.integers(0, 30, 400), rng.integers(0, 40, 400), rng.integers(1, 6, 400))]
    rows += [(99, p, 3) for p in range(40)] + [(None, 1, 5), (7, 1000, 4)]  # one customer rated everything
    frame = spark.createDataFrame(rows, "user_id bigint, product_id bigint, rating int")
    marks = {}
    for u, p, r in rows:
        if u is not None:
            marks.setdefault((u, p), []).append(r)
    matrix = np.zeros((100, 1001))
    for (u, p), found in marks.items():
        matrix[u, p] = np.mean(found)
    dots, common = matrix.T @ matrix, (matrix > 0).T.astype(int) @ (matrix > 0)
    norms = np.sqrt(np.diag(dots))
    want = []
    for p in np.flatnonzero(norms):
        near = sorted((-round(dots[p, q] / (norms[p] * norms[q]), 6), q)
                      for q in np.flatnonzero(common[p]) if q != p)
        want += [(p, rank, q, -s, common[p, q]) for rank, (s, q) in enumerate(near[:5], 1)]
    for block in (4, 64):
        assert sorted(map(tuple, co_rated_products(frame, block=block).collect())) == want


def test_a_busy_customers_pairs_stay_within_their_task():
    rated = [{"product_id": p, "rating": 3.0, "square": 9.0} for p in range(200)]
    kind = pa.list_(pa.struct([("product_id", pa.int64()), ("rating", pa.float64()), ("square", pa.float64())]))
    customers = pa.record_batch([pa.array([1]), pa.array([rated], kind)], names=["user_id", "rated"])
    sent = list(deal_out(iter([customers]), groups=4, blocks=1))
    assert sum(batch.num_rows for batch in sent) == 8  # for each group its own products, and all
    ordered = pa.Table.from_batches(sent).sort_by([("group", "ascending"), ("block", "ascending")])
    found = pa.Table.from_batches(list(best_pairs(iter(ordered.to_batches()), 5)))
    assert found.num_rows == 200 * 5  # of 39,800 pairs
    assert set(found["similar_id"].to_pylist()) == set(range(6))


def test_many_ratings_are_factorized_one_fit_at_a_time():
    assert [fits_at_once(n) for n in (0, 1_000_000, 2_000_000, 8_000_000)] == [4, 4, 2, 1]


def test_customers_of_one_partition_are_scored_by_several_tasks(spark):
    people = spark.range(50).coalesce(1).selectExpr(
        "id as user_id", "array(1.0D) as factors", "cast(null as array<bigint>) as owned")
    items = spark.range(20).selectExpr("id as product_id", "array(cast(id as double)) as factors")
    found = top_products(people, items, 3)
    assert found.select(F.spark_partition_id()).distinct().count() > 4
    assert {r.product_id for r in found.collect()} == {17, 18, 19}
