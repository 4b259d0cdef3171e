"""Statistics and basket operators on degenerate inputs built by the tests."""

from __future__ import annotations

import pytest

from shopsight.operators import statistics

STATS = "product_id bigint, avg_rating double, price double, total_reviews bigint"


@pytest.fixture(scope="module")
def spread(spark):
    """Prices 1..20 and one at 1000; a constant rating."""
    rows = [(i, 4.0, float(i), i) for i in range(1, 21)] + [(21, 4.0, 1000.0, 21)]
    return spark.createDataFrame(rows, STATS)


def test_one_price_outlier(spread):
    got = statistics.outliers(spread, ("price",)).collect()
    assert [(r.product_id, r.side) for r in got] == [(21, "high")]


def test_constant_column_has_null_correlation(spread):
    cells = {(r.x, r.y): r.corr for r in statistics.correlation_matrix(spread).collect()}
    assert cells[("avg_rating", "price")] is None
    assert cells[("avg_rating", "avg_rating")] is None
    assert cells[("price", "price")] == 1.0
    assert cells[("price", "total_reviews")] == cells[("total_reviews", "price")]


def test_constant_values_fill_first_bin(spread):
    got = statistics.histogram(spread, "avg_rating", 15).collect()
    assert [(r.bin, r["count"], r.lower, r.upper) for r in got] == [(1, 21, 4.0, 4.0)]


def test_maximum_goes_to_last_bin(spread):
    got = {r.bin: r["count"] for r in statistics.histogram(spread, "price", 15).collect()}
    assert got[15] == 1 and sum(got.values()) == 21


def test_box_whiskers_and_exact_quartiles(spread):
    row = statistics.box_summary(spread, ("price",)).first()
    assert (row.n, row.q1, row.median, row.q3) == (21, 6.0, 11.0, 16.0)
    assert row.upper_whisker == 20.0 and row.lower_whisker == 1.0


def test_two_rows_give_no_qq_or_pp_points(spark):
    two = spark.createDataFrame([(1, 4.0, 3.0, 1), (2, 4.0, 5.0, 1)], STATS)
    sample = statistics.systematic_sample(two)
    assert sample.count() == 2
    assert statistics.qq_points(sample).count() == 0
    assert statistics.pp_points(sample).count() == 0


def test_empty_input_statistics_are_null(spark):
    empty = spark.createDataFrame([], STATS)
    row = statistics.box_summary(empty, ("price",)).first()
    assert row.n == 0 and row.q1 is None and row.upper_whisker is None
    assert statistics.density(empty).count() == 0


def test_systematic_sample_cuts_upper_tail(spark):
    rows = [(i, 4.0, float(i), 1) for i in range(1500)]
    sample = statistics.systematic_sample(spark.createDataFrame(rows, STATS), "price", 1000)
    values = [r.value for r in sample.orderBy("position").collect()]
    assert values == [float(i) for i in range(1000)]
