"""The salted join returns exactly what a plain join returns."""

from __future__ import annotations

import pytest

from shopsight.operators.joins import hot_keys, join_dimension, with_scalars
from tests.compare import canonical


@pytest.fixture(scope="module")
def tables(spark):
    # Key 1 holds a third of the fact rows; key None and key 99 never match.
    fact = [(i, 1 if i % 3 == 0 else (None if i % 17 == 0 else i % 40)) for i in range(3000)]
    fact += [(5000 + i, 99) for i in range(5)]
    dim = [(k, f"v{k}") for k in range(0, 40)] + [(1, "second row of the hot key")]
    f = spark.createDataFrame(fact, "row bigint, key bigint")
    d = spark.createDataFrame(dim, "key bigint, value string")
    return f, d


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(tables, how):
    fact, dim = tables
    got = join_dimension(fact, dim, "key", how=how, min_share=0.1, spread=8)
    want = fact.join(dim, "key", how)
    assert got.columns == want.columns
    assert canonical(got.collect()) == canonical(want.collect())


def test_hot_keys_are_bounded_by_share(tables):
    fact, _ = tables
    assert [r.key for r in hot_keys(fact, "key", 0.1).collect()] == [1]
    assert hot_keys(fact, "key", 0.9).count() == 0


def test_with_scalars_keeps_row_count(spark, tables):
    fact, _ = tables
    one = fact.agg({"row": "max"})
    assert with_scalars(fact, one).count() == fact.count()
