"""Remove runs of sentences that an earlier document, or place, already has."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.corpus import read, stored, texts

BORDER = re.compile(rb"[.!?][.!?\"')\]]*\s+|\n\s*")


def sentences(text: bytes) -> list[bytes]:
    """The text's sentences with the white space after them; joined, they are the text."""
    ends = [m.end() for m in BORDER.finditer(text)]
    return [part for a, b in zip([0, *ends], [*ends, len(text)]) if (part := text[a:b])]


def run_borders(lengths: list[int], size: int, min_words: int, long_words: int) -> list[tuple[int, int]]:
    """First sentence and end of every run that is compared, for sentences of these ``lengths``.

    The shortest runs from each sentence on and up to each sentence together
    cover every longer run, to its last sentence.
    """
    n, words = len(lengths), np.cumsum([0, *lengths])
    places = np.arange(n + 1)
    stops = np.maximum(places[:-1] + size, np.searchsorted(words, words[:-1] + min_words))
    starts = np.minimum(places[1:] - size, np.searchsorted(words, words[1:] - min_words, "right") - 1)
    return sorted({*((a, b) for a, b in enumerate(stops.tolist()) if b <= n),
                   *((a, b) for b, a in enumerate(starts.tolist(), 1) if a >= 0),
                   *((a, a + 1) for a, length in enumerate(lengths) if length >= long_words)})


def find_repeated_runs(docs: DataFrame, size: int = 2, min_words: int = 15,
                       long_words: int = 50) -> DataFrame:
    """Sentences to remove, by document.

    Runs of at least ``size`` sentences and ``min_words`` words, and single
    sentences of at least ``long_words`` words, are compared with all others,
    regardless of case and white space.
    The run that comes first (by doc_id, then place) stays; all sentences that
    any other covers are to go.  Returns doc_id, positions (of sentences) and
    copied_from (the documents that hold the first runs), for documents with
    such sentences only.  Null and short texts have no runs; rows that repeat
    a doc_id count as one document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, places, stops = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                found = [part.split() for part in sentences(text.lower())]
                codes = np.array([xxhash.xxh3_64_intdigest(b" ".join(p)) for p in found], np.uint64)
                for place, stop in run_borders([*map(len, found)], size, min_words, long_words):
                    rows.append(row)
                    hashes.append(xxhash.xxh3_64_intdigest(codes[place:stop].tobytes()))
                    places.append(place)
                    stops.append(stop)
            yield pa.record_batch(
                [pa.array(np.array(hashes, np.uint64).view(np.int64)),
                 batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array(places, pa.int32()), pa.array(stops, pa.int32())],
                names=["run", "doc_id", "place", "stop"])

    found = stored(texts(docs).mapInArrow(
        runs, f"run bigint, doc_id {kind}, place int, stop int"), "sentence-runs")
    here = F.struct("doc_id", "place", "stop")
    first = (found.groupBy("run").agg(F.min(here).alias("first"), F.max(here).alias("last"))
             .where("first != last").select("run", "first"))
    # A run that overlaps the first one in the same document is part of it, not a copy.
    copies = found.join(first, "run").where(
        ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | (F.col("place") >= F.col("first.stop")))
    return copies.groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(
            F.sequence("place", F.col("stop") - 1))))).alias("positions"),
        F.collect_set("first.doc_id").alias("copied_from"))


def remove_repeated_runs(docs: DataFrame, **options: int) -> DataFrame:
    """The changed documents only: doc_id, copied_from, n_removed (sentences) and
    the remaining text."""
    @F.arrow_udf("string")
    def remaining(found: pa.Array, positions: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(found.to_pylist(), map(set, positions.to_pylist())):
            kept = b"".join(part for i, part in enumerate(sentences(text)) if i not in gone)
            out.append(kept.decode(errors="replace"))
        return pa.array(out, pa.string())

    found = find_repeated_runs(docs, **options).withColumnRenamed("doc_id", "id")
    return texts(docs).join(found, F.col("doc_id").eqNullSafe(F.col("id"))).select(
        "doc_id", "copied_from", F.size("positions").alias("n_removed"),
        remaining("text", "positions").alias("text"))


def repeated_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that repeat passages of others, with what remains of their text."""
    return remove_repeated_runs(read(spark, source_dir, "documents"))
