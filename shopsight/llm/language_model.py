"""Language-model scores of texts from a probabilistic suffix tree over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.corpus import read, stored, texts
from shopsight.llm.frequencies import (
    count_pieces,
    most_frequent,
    spread_pieces,
    sum_values,
    value_table,
)

END = b"\n"  # closes every text; inside, words are separated by one space
ORDER = 5  # bytes of the longest context
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return text.translate(_LOWER).split()


def tokens(text: bytes) -> list[bytes]:
    """The words, then one end."""
    return [*words(text), END]


def grams(text: bytes) -> np.ndarray:
    """Every symbol of a text packed with the ``ORDER`` symbols before it.

    The symbol is in the lowest byte, its context in the next ones, nearest
    first.  Before a text there are ends.
    """
    data = np.frombuffer(END * ORDER + b" ".join(words(text)) + END, np.uint8).astype(np.uint64)
    codes = data[ORDER:].copy()
    for k in range(1, ORDER + 1):
        codes |= data[ORDER - k:len(data) - k] << np.uint64(8 * k)
    return codes


def summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, with the sums of their counts."""
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]]) if len(codes) else order
    return codes[first], np.add.reduceat(counts, first) if len(codes) else counts


def count_grams(corpus: DataFrame, flush: int = 4_000_000) -> DataFrame:
    """Occurrences ``n`` of every distinct ``gram`` of the texts, summed per task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            found = batch.column(0).to_pylist()
            for i in range(0, len(found), 1000):
                new, n = np.unique(np.concatenate([grams(t) for t in found[i:i + 1000]]),
                                   return_counts=True)
                codes, counts = summed(np.r_[codes, new], np.r_[counts, n])
                if len(codes) > flush:
                    yield from packed(codes, counts)
                    codes, counts = codes[:0], counts[:0]
        yield from packed(codes, counts)

    def packed(codes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(codes), 100_000):
            yield pa.record_batch([pa.array(codes[i:i + 100_000].astype(np.int64)),
                                   pa.array(counts[i:i + 100_000])], names=["gram", "n"])

    return (corpus.select("text").mapInArrow(count, "gram bigint, n bigint")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def grow_tree(counts: DataFrame, min_gain: float = 1.0) -> DataFrame:
    """The contexts worth keeping, with their next-symbol counts.

    A context is kept if coding its own successors by their own distribution
    instead of that of the next shorter context saves at least ``min_gain``
    nats for each distinct successor.  Returns size (of the context), gram and
    n; the empty context is always kept.
    """
    spread = counts.select("n", "gram", F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("size"))
    level = (spread.groupBy("size", F.expr("gram & (shiftleft(1L, 8 * (size + 1)) - 1)").alias("gram"))
             .agg(F.sum("n").alias("n")))
    level = stored(level, "suffix-tree")
    context = F.shiftright("gram", 8)
    totals = level.groupBy("size", context.alias("context")).agg(F.sum("n").alias("total"))
    # Each row meets its context's total, then the same symbol in the next shorter context.
    rates = level.withColumn("context", context).join(totals, ["size", "context"]).withColumn(
        "rate", F.col("n") / F.col("total"))
    shorter = rates.select((F.col("size") + 1).alias("size"), F.col("gram").alias("ending"),
                           F.col("rate").alias("shorter"))
    gains = (rates.where("size > 0 and total > 1")
             .withColumn("ending", F.expr("gram & (shiftleft(1L, 8 * size) - 1)"))
             .join(shorter, ["size", "ending"])
             .groupBy("size", "context").agg(
                 F.sum(F.col("n") * F.log(F.col("rate") / F.col("shorter"))).alias("gain"),
                 F.count("*").alias("symbols"))
             .where(F.col("gain") >= min_gain * F.col("symbols")))
    kept = level.withColumn("context", context).join(
        gains.select("size", "context"), ["size", "context"], "left_semi")
    return kept.select("size", "gram", "n").union(level.where("size = 0").select("size", "gram", "n"))


class SuffixTree:
    """Smoothed next-symbol probabilities of the longest kept context.

    Each context's distribution is mixed with that of its longest kept
    suffix, which weighs as much as the context has distinct successors.
    """

    def __init__(self, size: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.levels = []
        for d in range(ORDER + 1):
            keys, counts = summed(gram[size == d].astype(np.uint64), n[size == d])
            contexts, kinds = np.unique(keys >> np.uint64(8), return_counts=True)
            totals = np.add.reduceat(counts, np.cumsum(kinds) - kinds) if len(keys) else counts
            self.levels.append((keys, counts, contexts, totals, kinds))
        self.seen = None

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """log10 of each gram's last symbol after its context."""
        chance = np.full(len(codes), 1 / 256)
        for d, (keys, counts, contexts, totals, kinds) in enumerate(self.levels):
            if len(keys):
                gram = codes & np.uint64((1 << 8 * (d + 1)) - 1)
                at = np.minimum(np.searchsorted(contexts, gram >> np.uint64(8)), len(contexts) - 1)
                known = contexts[at] == gram >> np.uint64(8)
                own = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
                n = np.where(keys[own] == gram, counts[own], 0)
                mixed = (n + kinds[at] * chance) / (totals[at] + kinds[at])
                chance = np.where(known, mixed, chance)
        return np.log10(chance)

    def scores(self, found: list[bytes], bits: int = 20) -> np.ndarray:
        """log10 probability of each text.

        Frequent grams are looked up in a table of 2 ** ``bits`` places, where
        each gram has one place and the latest one there stays.
        """
        if self.seen is None:
            self.seen = np.full(1 << bits, ~np.uint64(0)), np.zeros(1 << bits)
        grams_seen, values = self.seen
        out = []
        for text in found:
            codes = grams(text)
            place = (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
            result = values[place]
            new = np.flatnonzero(grams_seen[place] != codes)
            if len(new):
                result[new] = self.log_probabilities(codes[new])
                grams_seen[place[new]], values[place[new]] = codes[new], result[new]
            out.append(result.sum())
        return np.array(out)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with models of the texts for which ``held_out`` is false.

    A text (null: empty) counts as its words and one end.  Returns doc_id,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 probability with add-one token frequencies) and score (that of the
    suffix tree).
    """
    corpus = texts(docs)
    training = texts(docs.where(~F.coalesce(held_out, F.lit(False))))
    tree = SuffixTree(*(c.to_numpy() for c in grow_tree(count_grams(training)).toArrow().columns))
    model = training.sparkSession.sparkContext.broadcast(tree)
    del tree
    vocabulary = stored(count_pieces(training, tokens).withColumn(
        "value", F.log10(F.col("n") + F.lit(1.0))), "words")
    total = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = value_table(most_frequent(vocabulary))
    spread = spread_pieces(corpus, tokens, head, lambda found: model.value.scores(found))
    return sum_values(spread, vocabulary).select(
        "doc_id", F.col("n_pieces").alias("n_tokens"), "n_known",
        F.lit(total[0]).cast("long").alias("train_tokens"),
        (F.col("total") - F.col("n_pieces") * F.log10(F.lit(float(total[0] + total[1] + 1)))
         ).alias("base_score"),
        F.col("extra").alias("score"))


def held_out(doc_id: Column) -> Column:
    """A repeatable seventh of the documents, by the checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def language_model_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base and suffix-tree scores of all documents, learnt from six sevenths of them."""
    docs = read(spark, source_dir, "documents")
    return score_documents(docs, held_out(F.col("doc_id"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        "train_tokens", "base_score", "score")
