"""Normal distribution expressions and the key hash."""

from __future__ import annotations

import hashlib
import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from shopsight.functions import key_hash, norm_cdf, norm_ppf


def test_normal_functions_match_python(spark):
    probs = [0.0005, 0.01, 0.1, 0.3, 0.5, 0.77, 0.95, 0.9999]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    got = df.select("p", norm_ppf(F.col("p")).alias("q"),
                    norm_cdf(norm_ppf(F.col("p"))).alias("back")).collect()
    for r in got:
        assert r.q == pytest.approx(NormalDist().inv_cdf(r.p), abs=1e-9)
        assert r.back == pytest.approx(r.p, rel=1e-9)


def test_ppf_outside_unit_interval_is_null(spark):
    df = spark.createDataFrame([(0.0,), (1.0,)], "p double")
    assert [r[0] for r in df.select(norm_ppf(F.col("p"))).collect()] == [None, None]


def test_key_hash_matches_md5(spark):
    df = spark.createDataFrame([(10000003771, 100010220)], "a bigint, b bigint")
    got = df.select(key_hash(42, "a", "b")).first()[0]
    want = int(hashlib.md5(b"42:10000003771:100010220").hexdigest()[:8], 16)
    assert got == want


def test_norm_cdf_is_exact_in_both_tails(spark):
    points = [i / 8 for i in range(-48, 49)]
    got = spark.createDataFrame([(z,) for z in points], "z double").select(
        "z", norm_cdf(F.col("z")).alias("p")).collect()
    for r in got:
        assert r.p == pytest.approx(math.erfc(-r.z / 2 ** 0.5) / 2, rel=1e-12)
