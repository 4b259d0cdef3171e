"""Spelling variants against a comparison of all pairs.  All words are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shopsight.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def groups(words: list[str], min_chars: int, min_count: int, ratio: float) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_chars and n >= min_count}
    near = {w: sorted((v for v in counts if one_edit(v, w)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= ratio * counts[w] else None for w, v in near.items()}
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def collected(result) -> dict[str, tuple]:
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    return {r.word: tuple(r)[1:] for r in result.collect()}


@pytest.mark.parametrize("block", [2048, 7])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)  # small blocks are cut into parts
    rng = random.Random(block)
    known = ["".join(rng.choices("abknxé", k=rng.randint(2, 5))) for _ in range(400)]
    words = rng.choices(known, [1 / (i + 1) for i in range(len(known))], k=9000) + ["x" * 300, "x" * 299] * 2
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert collected(spelling.group_variants(docs, 2, 2, 2)) == groups(words, 2, 2, 2)


def test_odd_texts(spark):
    rows = [(1, None, 5), (1, "", 5), (None, "Überall ÜBERALL-überalL überall", 6), (2, "123 \n a", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n int")
    assert collected(spelling.group_variants(docs, 3, 1)) == {
        word: (None, word, 2, 1, None) for word in ("Überall", "überall")}
    assert collected(spelling.group_variants(docs.limit(0), 3, 1)) == {}
    with pytest.raises(ValueError):
        spelling.group_variants(docs, ratio=1)


def test_a_class_is_left_out_once():
    found = spelling.blocks_of("letter")
    assert len({block for block, _ in found}) == len(found) == 1 + len({ord(c) % spelling.CLASSES for c in "letter"})
    assert not len(spelling.near_pairs(["ab"], np.array([-1]), np.array([True]), False)[0])
