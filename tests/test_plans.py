"""Physical plans stay on the JVM, prune columns and limit early."""

from __future__ import annotations

from shopsight.plans import reports
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_reports(spark):
    source = data_dir("sf0.01")
    for query in (reports.rfm, reports.anchor_products, reports.same_category,
                  reports.review_sequences, reports.trending_products):
        text = plan_of(query(spark, source))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_read_only_needed_columns(spark):
    text = plan_of(reports.product_stats(spark, data_dir("sf0.01")))
    assert "review_text" not in text and "description" not in text


def test_top_k_without_full_sort(spark):
    text = plan_of(reports.trending_products(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in text


def test_per_group_limit_before_shuffle(spark):
    df = reports.same_category(spark, data_dir("sf0.01"))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or \
        "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_no_cartesian_products(spark):
    source = data_dir("sf0.01")
    for query in (reports.category_distribution, reports.anchor_products, reports.rfm,
                  reports.same_brand, reports.monthly_interactions, reports.top_users):
        assert "CartesianProduct" not in plan_of(query(spark, source))


def test_per_product_reports_aggregate_before_the_catalog_join(spark):
    text = plan_of(reports.category_distribution(spark, data_dir("sf0.01")))
    join_at = text.find("Join")
    assert join_at > 0
    below_join = text[join_at:]
    assert "HashAggregate" in below_join and "_salt" not in text


def test_content_lists_read_neither_clicks_nor_requests(spark, tmp_path):
    for name in ("products", "reviews"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir('sf0.001')}/{name}.parquet")
    assert reports.same_category(spark, str(tmp_path)).count() > 0
    assert reports.same_brand(spark, str(tmp_path)).count() > 0
