"""Streams stopped and restarted give the same tables as the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopsight.operators import routing
from shopsight.sources import read_table
from shopsight.streaming import jobs
from tests.compare import canonical
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def arrival_files(spark):
    """The sample click log cut into four files in arrival order."""
    source = data_dir("sf0.001")
    clicks = read_table(spark, source, "click_log")
    folder = tempfile.mkdtemp(prefix="clicks-")
    ordered = clicks.withColumn("_q", F.ntile(4).over(Window.orderBy("arrived_at", "event_id")))
    for q in range(1, 5):
        ordered.filter(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(
            os.path.join(folder, f"part{q}"))
    return source, folder


def _stage(folder, n, target):
    """Make the first ``n`` arrival files visible in ``target``."""
    for q in range(1, n + 1):
        src = os.path.join(folder, f"part{q}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                dst = os.path.join(target, f"p{q}-{name}")
                if not os.path.exists(dst):
                    with open(os.path.join(src, name), "rb") as a, open(dst, "wb") as b:
                        b.write(a.read())


def test_carts_do_not_depend_on_order_batches_or_stops(spark, arrival_files):
    source, folder = arrival_files
    whole = jobs.open_carts(spark, os.path.join(source, "click_log.parquet"),
                            tempfile.mkdtemp(prefix="carts-whole-")).collect()
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="carts-out-")
    for files in (1, 3, 4):
        _stage(folder, files, landing)
        found = jobs.open_carts(spark, landing, out, files_per_batch=1)
    assert canonical(found.collect()) == canonical(whole) and whole


def test_batches_do_not_read_what_earlier_ones_stored(spark, arrival_files, monkeypatch):
    def fail(*args):
        raise AssertionError("stored rows were read")

    monkeypatch.setattr(jobs, "read_runs", fail)
    jobs.ingest_clicks(spark, arrival_files[1] + "/part1", tempfile.mkdtemp(prefix="ingest-"))


def test_request_stream_matches_batch(spark):
    source = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="requests-out-")
    path = os.path.join(source, "shopper_requests.parquet")
    got = jobs.request_stream_intents(spark, path, out)
    again = jobs.request_stream_intents(spark, path, out)
    want = routing.classify_intent(read_table(spark, source, "shopper_requests"))
    assert canonical(got.collect()) == canonical(want.collect()) == canonical(again.collect())
