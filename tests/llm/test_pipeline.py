"""The corpus stages take effect one after another and keep the documents' columns."""

from __future__ import annotations

import random
import tempfile

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shopsight.llm.bpe import tokenizer_content

RANDOM = random.Random(8)
WORDS = ["".join(RANDOM.choices("aeioulmnrst", k=RANDOM.randint(3, 9))) for _ in range(2000)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


def test_stages_drop_what_they_should_and_keep_clean_documents(spark):
    question = "A train with 14 coaches leaves the old station at noon and reaches the far coast after 9 slow hours."
    clean = [prose(120) for _ in range(12)]
    texts = [f"{text}\nall rights reserved by the makers" for text in clean]
    texts += [texts[0], f"{prose(60)} {question} {prose(60)}", None, ""]
    # Columns named like those that the stages work with.
    docs = spark.createDataFrame([(i, t, len(t or ""), i, False, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, n_chars bigint, copy int, leaking boolean, label string")
    source = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([(0, question)], "item_id bigint, text string").write.parquet(f"{source}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[1:4]:
        columns, docs = docs.columns, stage(spark, docs, source).checkpoint()
        assert docs.columns == columns
        left.append({r.doc_id: r for r in docs.collect()})
    shorter, distinct, unleaked = left
    assert len(shorter) == len(texts) and all(shorter[i].text == clean[i] for i in range(12))
    assert all(r.n_chars == len(r.text or "") for r in shorter.values())
    assert set(distinct) == set(range(12)) | {13, 14}  # 12 copies 0, and 15 is as empty as 14
    assert set(unleaked) == set(distinct) - {13}
    tokens = corpus_pipeline.tokens(spark, docs, source).collect()
    assert {r.doc_id for r in tokens} == set(unleaked)
    library = Tokenizer.from_str(tokenizer_content("word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    for row in tokens:
        ids = library.encode(unleaked[row.doc_id].text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.token_ids) == (len(ids), np.array(ids, "<u4").tobytes())
