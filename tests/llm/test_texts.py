"""Corpus operators against brute force, libraries and exact round trips.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopsight.llm import (
    bpe,
    decontamination,
    frequencies,
    language_model,
    lines,
    near_duplicates,
    quality,
    sentences,
    suffixes,
    token_counts,
    trees,
    warc,
)
from tests.conftest import data_dir

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abdeginorstu", k=RANDOM.randint(2, 9))) for _ in range(3000)]


def prose(n: int, per_sentence: int = 9) -> str:
    parts = []
    for i in range(0, n, per_sentence):
        parts.append(" ".join(RANDOM.choices(WORDS, k=min(per_sentence, n - i))).capitalize() + ".")
    return " ".join(parts)


ODD = [None, "", " ", "a", "\n\n", "word " * 5000, "x" * 30_000, "Σ ΑΣ é İ \xa0 \x1c 日本",
       "<|endoftext|> don't <|startoftext|>b", "a\x00b", "same text", "same text"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with columns named like results and a repeated id."""
    rows = [(min(i, 10), t, -1, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_lines int, kept string")


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_line_report_equals_sql(spark):
    source = data_dir("sf0.001")
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS FROM '{source}/documents.parquet'")
    got = [tuple(r) for r in lines.common_line_report(spark, source).collect()]
    assert sorted(got) == sorted(db.execute(lines.COMMON_LINE_REPORT_SQL).fetchall())


def test_common_lines_go_everywhere(spark, odd):
    docs = documents(spark, [f"own {i}\n \tTerms Apply\v\nterms apply" for i in range(3)] + ["É\né"])
    got = lines.drop_common_lines(docs, min_documents=3).orderBy("doc_id").collect()
    assert [(r.text, r.n_lines, r.n_dropped) for r in got] == [
        ("own 0", 3, 2), ("own 1", 3, 2), ("own 2", 3, 2), ("É\né", 2, 0)]
    result = lines.drop_common_lines(odd, min_documents=2)
    assert result.count() == len(ODD) and sorted(result.columns) == sorted({*odd.columns, "n_dropped"})


def test_texts_of_very_many_lines(spark):
    own = [[f"{i} {n}" for n in range(20_000)] for i in range(2)]
    mixed = ["\n".join(line for pair in zip(found, ["shared", "Common"] * 10_000) for line in pair) for found in own]
    got = lines.drop_common_lines(documents(spark, mixed), min_documents=2).orderBy("doc_id").collect()
    assert [(r.n_lines, r.n_dropped, r.text) for r in got] == [(40_000, 20_000, "\n".join(found)) for found in own]


def test_text_statistics():
    counts, _ = quality.statistics("a b c é\na b c é\n \n# <".encode())
    assert dict(zip(quality.COUNTS, counts)) == {
        "n_words": 10, "word_chars": 10, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 8}


def test_trees_learn_and_stay_monotone():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] + 0.3 * rng.random(4000) > 0.6) ^ (x[:, 1] > 0.95)).astype(float)
    model = trees.fit(x[:3000], y[:3000], np.array([1, 0, -1]))
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.85
    for feature, sign in ((0, 1), (2, -1)):
        line = np.tile(rng.random((50, 1, 3)), (1, 40, 1))
        line[:, :, feature] = np.linspace(0, 1, 40)
        steps = np.diff(model.score(line.reshape(-1, 3)).reshape(50, 40), axis=1)
        assert (sign * steps >= -1e-12).all()


def test_quality_separates_held_out_labels(spark, odd):
    source = data_dir("sf0.01")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    model = quality.fit_quality(docs, labels.where("doc_id % 2 = 0"))
    scored = (labels.where("doc_id % 2 = 1").join(docs, "doc_id")
              .select("quality", quality.judge(F.col("text"), model).alias("of")).where("not of.base_failed"))
    right = scored.where("of.kept = (quality = 1)").count()
    assert right >= 0.97 * scored.count()
    assert odd.select(quality.judge(F.col("text"), model).alias("of")).where("of.kept is null").count() == 0
    assert quality.fit_quality(docs, labels.limit(0)).score(np.zeros((1, 10)))[0] > 0.5


def test_token_ids_and_decoding_equal_the_library(spark, odd):
    file = bpe.tokenizer_content("word_bpe_49k.json")
    library = Tokenizer.from_str(file)
    rows = odd.select("text", bpe.token_ids(F.col("text"), file).alias("ids")).select(
        "text", "ids", bpe.decoded(F.col("ids"), file).alias("decoded")).collect()
    encoder = bpe.encoder(file)
    random_words = ["".join(RANDOM.choices("aehinrst'é!0", k=RANDOM.randint(1, 15))) for _ in range(3000)]
    for text, ids, decoded in [*((r.text, r.ids, r.decoded) for r in rows),
                               *((w, encoder.encode(w.encode()), None) for w in random_words)]:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        if decoded is not None:
            assert decoded.decode() == library.decode(want, skip_special_tokens=False)


def test_token_counts_equal_the_library(spark, odd, monkeypatch):
    monkeypatch.setattr(frequencies, "HEAD_PIECES", 3)
    file = bpe.tokenizer_content("byte_bpe_50k.json")
    library = Tokenizer.from_str(file)
    got = [(r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(odd, file).collect()]
    want = [(len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for t in ODD]
    assert sorted(got) == sorted(want)


def test_leaks_are_found_with_other_values(spark):
    question = ("A farmer named {0} sells 12 {1} of apples to {2} and keeps another {3} {1} in the old barn, "
                "then {0} drives home along the river with 12 empty boxes.")
    item = question.format("Anna", "kg", "Boris", 30)
    other = question.replace("12", "75").format("Clara", "pounds", "David", 8)
    mixed = question.replace("12 empty", "13 empty").replace("12", "75").format("Clara", "kg", "David", 8)
    docs = documents(spark, [prose(80), f"{prose(40)} {item} {prose(40)}", f"{prose(30)} {other}", None, "", mixed])
    docs = docs.withColumn("leaking", F.lit(1)).withColumn("copy", F.lit(2))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "Too short.")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.share for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (5, 1)}
    assert found[1, 1] == found[2, 1] == 1 > found[5, 1]  # "12" stands for 75, so "13 empty" doesn't count
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()) == [0, 3, 4]
    assert near_duplicates.keep_one_of_each(docs).count() == 5


def test_windows_that_contradict_the_majority_are_left_out():
    window = lambda at, own, slots: {"at": at, "own": own, "slots": slots}
    found = [[window(0, [5, 6], [7, 8]), window(1, [5], [7]), window(2, [5], [9]), window(3, [5], [5])],
             [window(0, [5], [9]), window(1, [5], [8])], [window(0, [5], [5]), window(1, [5], [4])], []]
    assert [*map(decontamination.consistent, found)] == [[0, 1, 3], [1], [0], []]


def test_one_changed_value_does_not_hide_a_copied_question(spark):
    copied = ("A baker sells 12 loaves of fresh bread every morning before the shop closes, and in the late "
              "afternoon the same baker gives 12 loaves away to the people who wait outside.")
    fruit = "On the way home she bought 3 apples and 5 pears for the cake that her mother wanted to bake."
    docs = documents(spark, [copied.replace("12 loaves away", "13 loaves away"),
                             fruit.replace("3", "4").replace("5", "4")])
    benchmark = spark.createDataFrame([(0, copied), (1, fruit)], "item_id bigint, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}


def test_short_questions_and_lists_of_values_are_found(spark):
    items = ["Who wrote Hamlet?", "12 kg, 30 m and 7 lb, 9 oz, 40 km or 8 ml", "How old is the tower of Pisa?"]
    texts = [f"{prose(30)}\n{items[0]} {prose(30)}", f"{prose(30)} {items[1]} {prose(9)}",
             f"{prose(30)} {items[2]}", "Who wrote Faust?", items[1].replace("30", "31"),
             f"{prose(9)} {items[2].replace('Pisa', 'Paris')}", items[0]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2), (5, 2), (6, 0)}


def test_repeated_passages(spark, odd):
    passage = prose(70)
    texts = [prose(60), f"{prose(33)} {passage} {prose(21)}", prose(90), f"{prose(14)} {passage}", prose(50),
             f"{passage} {prose(40)}", None, ""]
    docs = documents(spark, texts)
    runs = {r.doc_id: r for r in sentences.remove_repeated_runs(docs).collect()}
    assert set(runs) == {3, 5} and runs[5].copied_from == [1]
    assert passage not in runs[3].text and runs[3].text in texts[3]
    spans = suffixes.find_repeats(docs).orderBy("doc_id").collect()
    assert [r.doc_id for r in spans] == [3, 5]
    for span in spans:
        words = texts[span.doc_id].split()[span.start:span.stop]
        assert " ".join(words) == passage
    assert sentences.find_repeated_runs(odd.limit(0)).count() == suffixes.find_repeats(odd.limit(0)).count() == 0
    assert sentences.find_repeated_runs(odd).count() >= 0 and suffixes.find_repeats(odd).count() >= 0


def test_text_in_a_loop_repeats_from_its_second_passage_on(spark):
    loops = {1: 50, 7: 56, 55: 55}  # words of the loop, and where the first passage of 50 or more ends
    texts = [" ".join(f"{n}w{i % n}" for i in range(400)) for n in loops]
    found = suffixes.find_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, r.stop) for r in found] == [
        (i, start, 400) for i, start in enumerate(loops.values())]


def test_few_long_sentences_are_repeated_passages(spark):
    shared = {"two": prose(50, 25), "one": prose(55, 55), "short end": f"{prose(20, 20)} {prose(8, 4)}"}
    for passage in shared.values():
        around = [prose(27) for _ in range(4)]
        docs = documents(spark, [f"{around[0]} {passage} {around[1]}", f"{around[2]} {passage} {around[3]}"])
        (changed,) = sentences.remove_repeated_runs(docs).collect()
        assert (changed.doc_id, changed.text) == (1, f"{around[2]} {around[3]}")


def test_language_model(spark, odd):
    texts = [prose(120) for _ in range(140)] + ODD[:9]
    docs = documents(spark, texts)
    held = F.col("doc_id") % 7 == 2
    got = {r.doc_id: r for r in language_model.score_documents(docs, held).collect()}
    tokens = {i: language_model.tokens((t or "").encode()) for i, t in enumerate(texts)}
    counts = Counter(t for i, found in tokens.items() if i % 7 != 2 for t in found)
    size = sum(counts.values())
    for i, found in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (size + len(counts) + 1)) for t in found)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known) == (len(found), sum(t in counts for t in found))
    shuffled = "".join(RANDOM.sample(texts[2], len(texts[2])))
    tree = language_model.grow_tree(language_model.count_grams(
        documents(spark, texts).select(F.coalesce("text", F.lit("")).cast("binary").alias("text")))).toPandas()
    model = language_model.SuffixTree(tree["size"].to_numpy(), tree.gram.to_numpy(), tree.n.to_numpy())
    real, noise = model.scores([texts[2].encode(), shuffled.encode()])
    assert real > noise
    following = np.arange(256, dtype=np.uint64) | np.uint64(ord("a") << 8 | ord("b") << 16)
    assert (10 ** model.log_probabilities(following)).sum() == pytest.approx(1)


def test_every_useful_context_is_kept(spark):
    # Only the farthest byte of a context tells what follows, so that all pairs of them are useful.
    n, shared = 120_000, 1 << 16
    counts = spark.range(n).select(
        F.expr(f"shiftleft(pmod(id, {shared}), 24) + shiftleft(id div {shared}, 40) + id div {shared}").alias("gram"),
        F.lit(10).cast("bigint").alias("n"))
    kept = language_model.grow_tree(counts).where("size = 5")
    assert kept.count() == 2 * (n - shared)


def test_archives_round_trip(spark):
    source = [(1, "http://a/", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://b/\r\nx", None),
              (4, "u", ""), (5, "u", "é" * 50_000), (5, "u", "é" * 50_000)]
    pages = spark.createDataFrame(source, "page_id bigint, url string, html string")
    import tempfile
    folder = tempfile.mkdtemp(prefix="archives-") + "/new"
    warc.write_archives(pages, folder)
    back = {int(r.page_id): r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in back.items()} == {
        1: ("revisit", "2"), 2: ("response", None), 3: ("revisit", "4"), 4: ("response", None),
        5: ("response", None)}
    assert back[5].payload.decode() == "é" * 50_000 and back[1].payload_bytes == 10


def test_damaged_archives_are_refused():
    whole = warc.record("7", "u", b"body", "X", None)
    with pytest.raises(ValueError):
        warc.parse_record(whole)  # the digest is wrong
    with pytest.raises(ValueError):
        warc.parse_record(whole[:-6])
    with pytest.raises(ValueError):
        list(warc.frames_of(memoryview(b"no frame")))


def test_near_duplicates_equal_brute_force(spark, odd, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    texts = [prose(60) for _ in range(20)]
    for _ in range(30):  # near copies, with up to three words changed
        words = texts[0].split()
        for i in RANDOM.sample(range(len(words)), RANDOM.randint(0, 3)):
            words[i] = RANDOM.choice(WORDS)
        texts.append(" ".join(words))
    texts += [texts[3], texts[3].upper(), None, "", "one two", "One  two"]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append(frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))))
    links = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
             if len(a & b) >= 0.8 * len(a | b)}
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (i, j) in links) for i in range(len(texts))]
    got = near_duplicates.find_near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.class_id for r in got] == root
    assert [r.n_links for r in got] == [
        len({sets[j] for j in range(len(texts)) if (i, j) in links} - {sets[i]}) for i in range(len(texts))]
    assert [r.n_copies for r in got] == [sets.count(s) - 1 for s in sets]
    kept = near_duplicates.keep_one_of_each(odd)
    assert kept.columns == odd.columns and near_duplicates.find_near_duplicates(odd.limit(0)).count() == 0


def test_near_copies_are_joined_by_few_edges(spark, monkeypatch):
    words, edges = [f"w{i}" for i in range(400)], []
    texts = [" ".join([*words[:i], "x", *words[i + 1:]]) for i in range(60)]
    connected = near_duplicates.connected
    monkeypatch.setattr(near_duplicates, "connected", lambda e: edges.append(e.count()) or connected(e))
    got = near_duplicates.find_near_duplicates(documents(spark, texts))
    assert {(r.class_id, r.n_links) for r in got.collect()} == {(0, 59)}
    assert edges[0] < 2 * len(texts)


def test_digest_is_of_little_endian_ids(spark):
    source = data_dir("sf0.001")
    library = Tokenizer.from_str(bpe.tokenizer_content("word_bpe_49k.json"))
    first = bpe.token_round_trip(spark, source).orderBy("doc_id").first()
    text = spark.read.parquet(f"{source}/documents.parquet").where(F.col("doc_id") == first.doc_id).first().text
    ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
    assert first.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
