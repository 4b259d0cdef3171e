"""Token alignment against a plain version with the libraries.  All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopsight.llm import alignment
from shopsight.llm.bpe import byte_letters, tokenizer_content

RANDOM = random.Random(8)
PARTS = ["token", " tokens", "  ", "\n", "é", "日本", "don't", " 1234", "...", " of", " the", "<|endoftext|>", "<s>", "x" * 9]


def made_up(n: int) -> str:
    return "".join(RANDOM.choices(PARTS, k=n))


def plain_report(texts: list[str | None]) -> list[tuple]:
    a_library = Tokenizer.from_str(tokenizer_content("byte_bpe_50k.json"))
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(
        model_proto=base64.b64decode(alignment.model_content("piece_bpe_32k.model")))
    byte = {letter: i for i, letter in enumerate(byte_letters())}
    out, links = [], []
    for text in texts:
        a = a_library.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_library.encode(text) if text else []
        strings = [[bytes(map(byte.get, a_library.id_to_token(i))) for i in a],
                   [bytes([int(p[3:5], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode()
                    for i, p in zip(b, map(b_library.id_to_piece, b))]]
        if text and any(b"".join(s) != (" " + text).encode() for s in strings):
            a, b, strings = [], [], [[], []]
        ends = [np.cumsum([len(x) for x in s], dtype=int).tolist() for s in strings]
        groups, start = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [e.index(end) + 1 for e in ends]
            groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), start, stop)))
            start = stop
        begins = [[0, *e[:-1]] for e in ends]
        links.append([(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
                      if begins[0][i] < ends[1][j] and begins[1][j] < ends[0][i]])
        out.append([len(a), len(b), len(groups), len(links[-1]),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""])
    docs = Counter(pair for found in links for pair in set(found))
    most = Counter()
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    return [(*row[:4], sum(docs[p] == most[p[0]] for p in found), sum(docs[p] for p in found), row[4])
            for row, found in zip(out, links)]


@pytest.mark.parametrize("head", [500_000, 5, 0])
def test_report_equals_plain_version(spark, monkeypatch, head):
    monkeypatch.setattr(alignment, "LONG_TEXT", 400)
    monkeypatch.setattr(alignment, "RANGE", 40)
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    monkeypatch.setattr(alignment, "HEAD_PAIRS", head)
    monkeypatch.setattr(alignment.ranges, "__defaults__", (40,))
    texts = [None, "", " ", "▁ not spelt", "a▁" * 300, "日本語" * 100, "a\x00b", " " * 900, *(made_up(i) for i in range(1, 200, 9))]
    docs = spark.createDataFrame([(min(i, 20), t, 1) for i, t in enumerate(texts)], "doc_id int, text string, n_a int")
    got = alignment.align_tokens(docs, tokenizer_content("byte_bpe_50k.json"),
                                 alignment.model_content("piece_bpe_32k.model"))
    want = [(min(i, 20), *row) for i, row in enumerate(plain_report(texts))]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert head or alignment.align_tokens(docs.limit(0), tokenizer_content("byte_bpe_50k.json"),
                                          alignment.model_content("piece_bpe_32k.model")).count() == 0


def test_fragments_join_in_any_order():
    to = alignment.loaded(tokenizer_content("byte_bpe_50k.json"), alignment.model_content("piece_bpe_32k.model"))
    for _ in range(60):
        text = made_up(30)
        size = len(text.encode()) + 1
        tokens = next(to.encode([" " + text]))
        whole = to.whole(to.fragment(tokens, size))
        cuts = [0, *sorted(RANDOM.sample(range(1, size), 6)), size]  # also inside tokens
        parts = [to.fragment(tuple((ids, ends - a) for ids, ends in alignment.ending(tokens, a, b)), b - a)
                 for a, b in zip(cuts, cuts[1:])]
        left = reduce(to.join, parts, alignment.Fragment())
        right = reduce(lambda x, y: to.join(y, x), reversed(parts), alignment.Fragment())
        for found in (to.whole(left), to.whole(right)):
            assert found[0].tolist() == whole[0].tolist() and found[1] == whole[1]
            assert sorted(found[2]) == sorted(whole[2])
