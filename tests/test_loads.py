"""Versioned tables, committed runs and the incremental review load."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from shopsight.operators import prepare
from shopsight.plans import loads
from shopsight.plans.tables import ShopTables
from shopsight.sources import read_latest, sinks, write_version
from tests.compare import canonical
from tests.conftest import data_dir


def test_versions_replace_without_deleting(spark):
    table = tempfile.mkdtemp(prefix="table-") + "/t"
    write_version(spark.range(3), table)
    write_version(spark.range(5), table)
    assert read_latest(spark, table).count() == 5
    assert spark.read.parquet(table + "/version=0").count() == 3


def test_incremental_load_survives_a_stop(spark, monkeypatch):
    source = data_dir("sf0.001")
    t = ShopTables(spark, source)
    root = tempfile.mkdtemp(prefix="incremental-")
    cuts = [dt.datetime(2023, 7, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1),
            dt.datetime(2026, 1, 1)]
    assert loads.incremental_review_run(spark, t.reviews, t.dimension, root, cuts[0])
    real = sinks.append_run
    calls = {"n": 0}

    def crash_after_first_table(tables, dirs, commit_dir, run, progress):
        first = next(iter(tables))
        tables[first].write.parquet(f"{dirs[first]}/run={run}/attempt=stopped")
        calls["n"] += 1
        raise RuntimeError("stopped in the middle of a run")

    monkeypatch.setattr(loads, "append_run", crash_after_first_table)
    with pytest.raises(RuntimeError):
        loads.incremental_review_run(spark, t.reviews, t.dimension, root, cuts[1])
    monkeypatch.setattr(loads, "append_run", real)
    for cut in cuts[1:]:
        loads.incremental_review_run(spark, t.reviews, t.dimension, root, cut)
    assert not loads.incremental_review_run(spark, t.reviews, t.dimension, root, cuts[2])
    got = loads.incremental_interactions(spark, root)
    want = prepare.review_load(t.reviews, t.products)
    assert calls["n"] == 1
    assert canonical(got.collect()) == canonical(want.collect())


def test_csv_round_trip_with_declared_schema(spark):
    from shopsight.sources import PRODUCTS_SCHEMA, read_csv

    # Made-up catalog rows, including a null brand and a trailing space.
    rows = [(1, "Kettle", "Kitchen", "Acme", 20.0, None, None),
            (2, "Lamp", "Home ", None, 10.5, "warm light", None),
            (3, ' say "hi", ', "", "a\\", 0.1, 'two\nlines\r\n"x"\\"', dt.datetime(2024, 5, 1, 2, 3, 4, 5678))]
    df = spark.createDataFrame(rows, PRODUCTS_SCHEMA)
    table = tempfile.mkdtemp(prefix="csv-") + "/products"
    sinks.write_csv(df, table + "/export")
    back = read_csv(spark, table + "/export", PRODUCTS_SCHEMA)
    assert back.orderBy("product_id").collect() == df.orderBy("product_id").collect()
    inferred = read_csv(spark, table + "/export")
    assert inferred.count() == 3


def test_reviews_load_alike_from_csv(spark):
    from shopsight.sources import read_table

    source, exports = data_dir("sf0.001"), tempfile.mkdtemp(prefix="csv-")
    for name in ("products", "reviews"):
        sinks.write_csv(read_table(spark, source, name), f"{exports}/{name}.csv")
    got = loads.csv_review_load(spark, exports)
    want = loads.review_load(spark, source)
    assert canonical(got.drop("review_text").collect()) == canonical(want.collect())
    texts = read_table(spark, source, "reviews").select("review_id", "review_text").distinct()
    kept = got.select("review_id", "review_text")
    assert kept.exceptAll(texts).isEmpty()


def test_version_metadata_and_run_filter(spark):
    from shopsight.sources.sinks import append_run, latest_meta, read_runs

    root = tempfile.mkdtemp(prefix="meta-")
    assert latest_meta(spark, root + "/t") is None
    write_version(spark.range(2), root + "/t", meta={"through_run": 4})
    assert latest_meta(spark, root + "/t")["through_run"] == 4
    for run in range(3):
        append_run({"rows": spark.range(run, run + 1)}, {"rows": root + "/log/rows"},
                   root + "/log", run, {"high": run})
    every = read_runs(spark, root + "/log/rows", root + "/log", "id bigint")
    recent = read_runs(spark, root + "/log/rows", root + "/log", "id bigint",
                       keep=lambda rec: rec["high"] >= 1)
    assert sorted(r.id for r in every.collect()) == [0, 1, 2]
    assert sorted(r.id for r in recent.collect()) == [1, 2]
