"""The scheduled jobs: their laws, and serving from published models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shopsight.plans import insights, jobs, models, reports
from shopsight.plans.loads import warehouse
from shopsight.sources import read_latest


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    """The scorecard of one training run, whose models the tests serve from."""
    return jobs.model_training(spark, sf0001).collect()


def ranks_without_gaps(found, *keys):
    counts = found.groupBy(*keys).agg(F.max("rank").alias("top"), F.countDistinct("rank").alias("n"),
                                      F.count(F.lit(1)).alias("rows"))
    return counts.filter("top <> n or rows <> n").isEmpty()


def test_training_scores_every_model_and_publishes_the_grid(spark, sf0001, trained):
    assert sorted(r.model for r in trained) == ["als", "fp_growth", "kmeans", "word2vec"]
    assert all(r.value is not None and r.value > 0 for r in trained)
    grid = read_latest(spark, f"{warehouse(spark, sf0001)}/als_tuning").collect()
    best = [r for r in grid if r.is_best]
    assert len(grid) == 18 and len(best) == 1
    assert best[0].validation_rmse == min(r.validation_rmse for r in grid) > 0


def test_scorecards_add_to_the_history(spark, sf0001, trained):
    from shopsight.sources.sinks import committed_runs

    history = f"{warehouse(spark, sf0001)}/model_scorecard"
    before = len(committed_runs(spark, history))
    assert jobs.model_scorecard(spark, sf0001).count() == 4
    assert len(committed_runs(spark, history)) == before + 1


def test_report_figures_equal_the_single_queries(spark, sf0001):
    report = jobs.insight_report(spark, sf0001)
    products = reports.product_stats(spark, sf0001).count()
    sizes = {r.figure: r["count"] for r in report.groupBy("figure").count().collect()}
    assert sizes["product_scatter"] == sizes["product_reviews"] == products
    assert sizes["product_sample"] == min(products, 1000) and sizes["box"] == 14
    median = report.filter("figure = 'box' and series = 'price' and label = 'median'").first().y
    assert median == insights.box_summary(spark, sf0001).filter("column = 'price'").first().median


def test_segments_keep_exact_figures(spark, sf0001):
    got = models.segment_customers(spark, sf0001)
    figures = ["user_id", "recency", "frequency", "monetary"]
    want = reports.rfm(spark, sf0001).select(figures)
    assert got.select(figures).exceptAll(want).isEmpty() and got.count() == want.count()
    unknown = F.col("recency").isNull() | F.col("monetary").isNull()
    assert got.filter(unknown != F.col("segment").isNull()).isEmpty()
    mean = {r.segment: r.m for r in got.filter("segment is not null").groupBy("segment").agg(
        F.avg("monetary").alias("m")).collect()}
    assert mean["vip"] > mean["potential"] > mean["churn_risk"]


def test_sketched_quartiles_stay_within_the_rank_error(spark, sf001):
    stats = reports.product_stats(spark, sf001)
    for row in insights.approx_box_summary(spark, sf001).collect():
        values = sorted(r[0] for r in stats.select(row.column).dropna().collect())
        assert row.n == len(values)
        for share, value in ((0.25, row.q1), (0.5, row["median"]), (0.75, row.q3)):
            below = sum(v < value for v in values)
            upto = sum(v <= value for v in values)
            at = share * (len(values) - 1)
            assert below - 1 - 0.001 * len(values) <= at <= upto + 0.001 * len(values)
