"""Fingerprints and their components against all pairs.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shopsight.llm import components, simhash


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], max_bits: int) -> list[int]:
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize(("max_bits", "long"), [(0, 512), (1, 512), (2, 512), (2, 3), (3, 3)])
def test_links_equal_all_pairs(spark, monkeypatch, max_bits, long):
    monkeypatch.setattr(simhash, "LONG", long)
    rng = random.Random(max_bits)
    prints = {0, 2 ** 64 - 1}
    while len(prints) < 400:  # near and far relatives of earlier ones
        start = rng.choice([*sorted(prints)[:40], rng.getrandbits(64)])
        for _ in range(rng.randint(1, 4)):
            start ^= 1 << rng.randrange(64)
        prints.add(start)
    ordered = sorted(prints, key=lambda p: p - (p >> 63 << 64))
    frame = spark.createDataFrame([(p - (p >> 63 << 64),) for p in ordered], "print bigint")
    edges = simhash.link_prints(frame, max_bits).collect()
    place = {p - (p >> 63 << 64): i for i, p in enumerate(ordered)}
    a, b = (np.array([place[e[side]] for e in edges], int) for side in (0, 1))
    assert simhash.local_roots(len(ordered), a, b).tolist() == plain_components(ordered, max_bits)


def test_groups(spark):
    rng = random.Random(3)
    base = [rng.choice(["ab", "cd", "É", "xyz", "q", "r"]) + str(i % 97) for i in range(300)]
    texts = [None, "", " \n", "one", "One two", "one TWO", "word " * 70_000, " ".join(base),
             "\t".join(base).upper().replace("É", "É"), *(" ".join(base[:i] + base[i + 1:]) for i in range(0, 300, 25))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn(
        "print", F.lit("x")).withColumn("component_id", F.lit(-1))
    got = simhash.group_by_fingerprint(docs).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in got] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in got] == plain_components(prints, 2)
    assert simhash.group_by_fingerprint(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "d"), (2, "a b c")], "doc_id int, text string")
    assert sorted(simhash.group_by_fingerprint(odd).select("doc_id", "component_id").collect(), key=str) == [
        (2, 2), (4, 2), (4, 4), (None, 2)]


def test_size_estimates_do_not_grow_with_the_rounds(spark, capsys):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = components.connected(chain)
    assert labels.where("label = 0").count() == 201
    labels.explain("cost")
    shown = capsys.readouterr().out
    assert "sizeInBytes" in shown and "E+" not in shown
