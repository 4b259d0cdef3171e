"""Repeated passages against a comparison of all of them.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopsight.llm import corpus, suffixes


def plain_spans(texts: dict[int, str | None], size: int) -> set[tuple]:
    """doc_id, start and stop of all that is in a passage an earlier place has."""
    first, spans = {}, set()
    for doc_id, text in sorted(texts.items()):
        words, covered = (text or "").lower().split(), []
        for place in range(len(words) - size + 1):
            at = first.setdefault(tuple(words[place:place + size]), (doc_id, place))
            if at[0] != doc_id or place - at[1] >= size:
                if covered and place <= covered[-1][1]:
                    covered[-1][1] = place + size
                else:
                    covered.append([place, place + size])
        spans |= {(doc_id, *span) for span in covered}
    return spans


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_spans_equal_comparison_of_all_passages(spark, coalesce):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(500)]
    new = lambda n: rng.choices(vocabulary, k=n)
    common, texts = new(70), {}
    for doc_id in range(120):
        words = new(rng.randint(0, 90))
        if doc_id % 3 == 0:
            words += common
        if doc_id > 20:  # cuts of 35 to 80 words of an earlier text, some with a changed word
            other = (texts[rng.randrange(doc_id)] or "").split()
            start = rng.randrange(len(other) + 1)
            words += other[start:start + rng.randint(35, 80)]
            if words and rng.random() < 0.5:
                words[rng.randrange(len(words))] = "changed"
        texts[doc_id] = " ".join(words + new(rng.randint(0, 30))) or None
    texts[200] = " ".join(["again and"] * 150)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)  # frequent passages span parts
    try:
        found = suffixes.find_repeats(docs).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert {(r.doc_id, r.start, r.stop) for r in found} == plain_spans(texts, 50)
    assert all(r.source_id <= r.doc_id and r.n_words == r.stop - r.start for r in found)


def test_a_passage_is_found_though_others_share_only_its_middle(spark):
    rng = random.Random(4)
    new = lambda n: [f"v{rng.randrange(5000)}" for _ in range(n)]
    passages = [new(50) for _ in range(40)]
    part = lambda i: new(20) + passages[i][1:49] + new(20)
    texts = ([" ".join(new(30) + p + new(30)) for p in passages] + [" ".join(part(i)) for i in range(40)]
             + [" ".join(new(25) + p + new(25)) for p in passages])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.doc_id, r.source_id, r.start, r.stop) for r in suffixes.find_repeats(docs).collect()}
    assert found == {(80 + i, i, 25, 75) for i in range(40)}


def test_long_windows_hash_alike():
    codes = np.random.default_rng(1).integers(0, 1 << 63, 400, dtype=np.uint64)
    for size in (13, 50):
        plain = []
        for i in range(400 - size + 1):
            total = 0
            for code in codes[i:i + size].tolist():
                total = (total * int(corpus.BASE) + code) % (1 << 64)
            plain.append(total)
        assert (corpus.windows(codes, size) == corpus.mix(np.array(plain, np.uint64))).all()
