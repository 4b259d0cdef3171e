"""Group spelling variants: words one edit apart, by Gram matrices of their letter counts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.corpus import stored, texts
from shopsight.llm.frequencies import count_pieces

WORD = re.compile("[a-zÀ-ÿ]+")
CLASSES = 10  # letters are dealt into so many classes to find a word's blocks
BLOCK = 2048  # words that one matrix compares at most with as many others


def blocks_of(word: str) -> list[tuple[bytes, int]]:
    """The blocks a word belongs to, each with the class of the letter left out.

    A block is a number of letters of each class.  The word's own has none
    left out (-1).  Words one edit apart have equal letters but for the edited
    one, so they meet where that letter is left out of the longer, or of both.
    """
    classes = sorted(ord(letter) % CLASSES for letter in word)
    return [(bytes(classes), -1), *((bytes(classes[:i] + classes[i + 1:]), c) for i, c in enumerate(classes)
                                    if i == 0 or classes[i - 1] != c)]


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def letter_counts(rows: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """How often each row holds each letter of the ``alphabet``."""
    at = np.searchsorted(alphabet, rows) + np.arange(len(rows))[:, None] * len(alphabet)
    return np.bincount(at.ravel(), minlength=len(rows) * len(alphabet)).reshape(
        len(rows), len(alphabet)).astype(float)


def one_replaced(a: np.ndarray, b: np.ndarray, left_out: np.ndarray) -> np.ndarray:
    """Whether words of one length differ in one letter, of the class left out of a.

    Words whose letters have equal classes share several blocks; the class
    makes them count in one only.
    """
    other = a != b
    at = other.argmax(axis=1)
    return (other.sum(axis=1) == 1) & (a[np.arange(len(a)), at] % CLASSES == left_out)


def one_more(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether a is b with one letter inserted."""
    before = np.cumprod(a[:, :-1] == b, axis=1).sum(axis=1)
    after = np.cumprod((a[:, 1:] == b)[:, ::-1], axis=1).sum(axis=1)
    return before + after >= b.shape[1]


def near_pairs(words: list[str], left_out: np.ndarray, first: np.ndarray, across: bool,
               slab: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words of one block that are one edit apart, as two lists of places.

    ``across``: compare only words that are ``first`` with ones that are not.
    Products of the letter counts give squared distances: at most two for
    words one edit apart.  The edit itself is then checked.
    """
    longer, shorter = np.flatnonzero(left_out >= 0), np.flatnonzero(left_out < 0)
    none = np.empty(0, np.int64)
    if not len(longer):
        return none, none
    long_rows = letters([words[i] for i in longer])
    alphabet, found = np.unique(long_rows), []
    long_counts = letter_counts(long_rows, alphabet)
    sides = [(longer, long_rows, long_counts)]
    if len(shorter) and long_rows.shape[1] > 1:
        short_rows = letters([words[i] for i in shorter])
        within = np.isin(short_rows, alphabet).all(axis=1)  # else no longer word holds all its letters
        shorter, short_rows = shorter[within], short_rows[within]
        sides.append((shorter, short_rows, letter_counts(short_rows, alphabet)))
    for others, rows, counts in sides:
        size = (counts ** 2).sum(axis=1)
        for start in range(0, len(longer), slab):
            part = long_counts[start:start + slab]
            distance = (part ** 2).sum(axis=1)[:, None] + size - 2 * part @ counts.T
            i, j = np.nonzero(distance <= 2)
            i += start
            if others is longer:
                i, j = i[i < j], j[i < j]
            if across:
                apart = first[longer[i]] != first[others[j]]
                i, j = i[apart], j[apart]
            step = max(1, 4_000_000 // long_rows.shape[1])
            for k in range(0, len(i), step):  # keeps the letters that are compared at once few
                a, b = i[k:k + step], j[k:k + step]
                near = (one_replaced(long_rows[a], rows[b], left_out[longer[a]]) if others is longer
                        else one_more(long_rows[a], rows[b]))
                found.append((longer[a[near]], others[b[near]]))
    return tuple(map(np.concatenate, zip(*found))) if found else (none, none)


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (word, n) with near ones: word, n_near
    and near, the near word of largest n (ties: the smallest) with its ``n``."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks_of(word) for word in batch.column(0).to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            blocks, classes = zip(*(pair for f in found for pair in f)) if found else ((), ())
            yield pa.record_batch([pa.array(blocks, pa.binary()), pa.array(classes, pa.int32()),
                                   *(column.take(rows) for column in batch.columns)],
                                  names=["block", "left_out", "word", "n"])

    members = stored(words.select("word", "n").mapInArrow(
        spread, "block binary, left_out int, word string, n bigint"), "letter-blocks")
    # A large block is cut into parts; every two parts meet in a cell of their own.
    sizes = (members.groupBy("block").agg(F.count("*").alias("size"), F.max("left_out").alias("longer"))
             .where("size > 1 and longer >= 0")
             .select("block", F.ceil(F.col("size") / BLOCK).cast("int").alias("parts")))
    cells = (members.join(sizes, "block")
             .withColumn("part", F.expr("cast(pmod(xxhash64(word), parts) as int)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .groupBy("block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
             .agg(F.collect_list(F.struct("word", "n", "left_out", "part")).alias("members")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts, best = [], [], []
            for low, high, cell in zip(*(c.to_pylist() for c in batch.columns)):
                cell.sort(key=lambda m: (-m["n"], m["word"]))
                a, b = near_pairs([m["word"] for m in cell], np.array([m["left_out"] for m in cell]),
                                  np.array([m["part"] == low for m in cell]), low != high)
                near = np.full(len(cell), len(cell))
                np.minimum.at(near, np.r_[a, b], np.r_[b, a])
                times = np.bincount(np.r_[a, b], minlength=len(cell))
                for i in np.flatnonzero(times):
                    found.append(cell[i]["word"])
                    counts.append(times[i])
                    best.append({"less": -cell[near[i]]["n"], "word": cell[near[i]]["word"]})
            yield pa.record_batch(
                [pa.array(found, pa.string()), pa.array(counts, pa.int64()),
                 pa.array(best, pa.struct([("less", pa.int64()), ("word", pa.string())]))],
                names=["word", "n_near", "near"])

    return (cells.select("low", "high", "members")
            .mapInArrow(compare, "word string, n_near bigint, near struct<less: bigint, word: string>")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
            .select("word", "n_near", F.struct(F.col("near.word").alias("word"),
                                               (-F.col("near.less")).alias("n")).alias("near")))


def follow(forms: DataFrame) -> DataFrame:
    """word and root: where the chain of ``forms`` (word, form) from each word ends.

    Every round doubles the steps taken.  The chains must have no cycle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: float = 5) -> DataFrame:
    """Words of the texts, each with the more usual word it may be a variant of.

    Words are runs of Latin letters, A-Z in lower case, with at least
    ``min_chars`` letters and ``min_count`` occurrences (n).  Two are near if
    one inserted, deleted or replaced letter tells them apart.  A word's form
    is its near word of largest n (ties: the smallest), if that is at least
    ``ratio`` times the word's own n, else null; its root is where the forms
    lead to, the word itself if it has none.  Returns word, form, root, n,
    n_near (number of near words) and form_n.  Null and empty texts have no
    words; repeated rows count each time.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")

    def split(text: bytes) -> list[str]:
        return [word for word in WORD.findall(text.lower().decode(errors="replace")) if len(word) >= min_chars]

    words = stored(count_pieces(texts(docs), split).where(F.col("n") >= min_count)
                   .select(F.col("piece").cast("string").alias("word"), "n"), "words")
    near = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("near.n") >= ratio * F.col("n"), F.col("near")).alias("near")).checkpoint()
    roots = follow(near.where("near is not null").select("word", F.col("near.word").alias("form")))
    return near.join(roots, "word", "left").select(
        "word", F.col("near.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("near.n").alias("form_n"))
