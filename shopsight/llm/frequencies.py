"""Sums over the pieces (words, pre-tokens) of every document, by looking each
distinct piece up once.

A natural corpus repeats few pieces very often and has an unbounded tail of
rare ones.  The most frequent pieces go to every task in a table of bounded
size and are summed where the text is read; only the rare ones travel, as
(document, piece, frequency) rows, to a join with the vocabulary.  So no join
key is hot, and token ids or piece lists are never stored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Splitter = Callable[[bytes], Iterable[bytes | str]]

COUNTED = pa.schema([("piece", pa.binary()), ("n", pa.int64())])
# Bounds of the table that every task holds: pieces, and bytes of one piece.
HEAD_PIECES, HEAD_BYTES = 200_000, 48


def count_pieces(texts: DataFrame, split: Splitter, flush: int = 100_000) -> DataFrame:
    """Occurrences (``n``) of every distinct ``piece`` in the column ``text``.

    Counts are summed per task first; a task holds at most about ``flush``
    distinct pieces before it passes them on, and copies one text at a time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(split(text.as_py()))
                if len(counts) > flush:
                    yield from _packed(counts)
                    counts.clear()
        yield from _packed(counts)

    return (texts.select("text").mapInArrow(count, "piece binary, n bigint")
            .groupBy("piece").agg(F.sum("n").alias("n")))


def _packed(counts: Counter, size: int = 50_000) -> Iterator[pa.RecordBatch]:
    pieces, numbers = list(counts), list(counts.values())
    for i in range(0, len(pieces), size):
        yield pa.record_batch([pa.array(pieces[i:i + size], pa.binary()),
                               pa.array(numbers[i:i + size], pa.int64())], schema=COUNTED)


def most_frequent(counts: DataFrame) -> DataFrame:
    """The pieces of ``counts`` that are worth a place in every task's table."""
    return (counts.where(F.octet_length("piece") <= HEAD_BYTES)
            .orderBy(F.desc("n"), "piece").limit(HEAD_PIECES))


def value_table(values: DataFrame) -> dict[bytes, float]:
    """piece and value of a table of bounded size, brought to the driver in packed form."""
    table = values.select("piece", "value").toArrow()
    return dict(zip(table.column(0).to_pylist(), table.column(1).to_pylist()))


def spread_pieces(texts: DataFrame, split: Splitter, head: dict[bytes | str, float],
                  extra: Callable[[list[bytes]], Iterable[float]] | None = None) -> DataFrame:
    """The texts' sums of the values in ``head``, and their other pieces one a line.

    ``texts`` has doc_id and text.  Every text has at least one line; the
    first also tells doc_id, n_bytes, n_pieces, n_known and total, as
    ``text``, and ``extra``: any other number that is to be had from the text
    alone.  For :func:`sum_values`.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(head)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value_of = frequent.value.get
        for batch in batches:
            sizes, lengths, known, totals, starts, rare, times = [], [], [], [], [0], [], []
            found = batch.column(2).to_pylist()
            for text in found:
                pieces = list(split(text))
                values = list(map(value_of, pieces))
                if None in values:
                    others = Counter(p for p, value in zip(pieces, values) if value is None)
                    values = [value for value in values if value is not None]
                    rare += others.keys()
                    times += others.values()
                sizes.append(len(text))
                lengths.append(len(pieces))
                known.append(len(values))
                totals.append(float(sum(values)))
                starts.append(len(rare))
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(rare, pa.binary()), pa.array(times, pa.int64())], ["piece", "times"]))
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(known, pa.int64()),
                 pa.array(totals, pa.float64()),
                 pa.array(extra(found) if extra else [None] * len(found), pa.float64()), lists],
                names=["row", "doc_id", "n_bytes", "n_pieces", "n_known", "total", "extra", "rare"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    parts = (texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
             .mapInArrow(summed, f"row bigint, doc_id {kind}, n_bytes bigint, n_pieces bigint, "
                                 "n_known bigint, total double, extra double, "
                                 "rare array<struct<piece: binary, times: bigint>>"))
    # A text without rare pieces gets one that no text can hold, with null ``times``: null keys would
    # all meet in one task.
    return parts.select("row", F.struct("doc_id", "n_bytes", "n_pieces", "n_known", "total",
                                        "extra").alias("text"), F.posexplode_outer("rare").alias("at", "of")).select(
        "row", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("text")).alias("text"),
        F.coalesce("of.piece", F.concat(F.unhex(F.lit("FF")), F.col("row").cast("string").cast("binary")),
                   ).alias("piece"),
        "of.times")


def sum_values(spread: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Complete the sums of :func:`spread_pieces` with the values of rare pieces.

    ``vocabulary`` has piece and value.  Returns, for every text, doc_id,
    n_bytes, n_pieces, n_known (pieces that have a value), total (sum of the
    values) and extra.  A text without pieces has zeros; rows that repeat a doc_id
    stay apart.
    """
    return (spread.join(vocabulary.select("piece", "value"), "piece", "left").groupBy("row").agg(
        F.first("text", ignorenulls=True).alias("text"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("times"))), F.lit(0)).alias("known"),
        F.coalesce(F.sum(F.col("value") * F.col("times")), F.lit(0.0)).alias("rest"),
    ).select("text.doc_id", "text.n_bytes", "text.n_pieces",
             (F.col("text.n_known") + F.col("known")).alias("n_known"),
             (F.col("text.total") + F.col("rest")).alias("total"), "text.extra"))
