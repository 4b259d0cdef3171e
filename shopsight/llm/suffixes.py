"""Find long passages that repeat across documents with a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.corpus import WordCodes, read, stored, texts, windows

PREFIX = 40  # words of a suffix by which it is selected
MARK_BITS = 27


def minimisers(hashes: np.ndarray, span: int) -> np.ndarray:
    """For every ``span`` neighbouring hashes, the position of the smallest.

    It depends on their content alone: equal passages get equal positions.
    """
    if len(hashes) < span:
        return np.empty(0, np.int64)
    view = np.lib.stride_tricks.sliding_window_view(hashes, span)
    return view.argmin(axis=1) + np.arange(len(view))


def mark_set(values: DataFrame) -> np.ndarray:
    """A packed bitmap of fixed size with the leading bits of the column ``suffix``.

    Bitmaps are put together in parts by Spark; the driver receives these only.
    """
    place = F.shiftrightunsigned("suffix", 64 - MARK_BITS) + 1
    marks = np.zeros(1 << MARK_BITS - 3, np.uint8)
    parts = values.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    for bucket, bits in zip(parts.column(0).to_pylist(), parts.column(1).to_pylist()):
        start = (bucket - 1) * len(bits)
        marks[start:start + len(bits)] = np.frombuffer(bits, np.uint8)[:len(marks) - start]
    return marks


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the set."""
    place = hashes >> np.uint64(64 - MARK_BITS)
    return marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def compare_neighbours(batches: Iterator[pa.RecordBatch], gap: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of passages that the one that comes first in the array is apart from.

    Batches have passage, doc_id and place, sorted.  Two occurrences are apart
    if they are in different documents or at least ``gap`` words lie between
    their places.  Yields passage, doc_id, place and the first one's document,
    source_id.  What the order inside this part can't decide is told by rows
    with a ``role``: "end", the first occurrence of the last passage, and
    "open", occurrences of the first passage that an earlier part may precede.
    """
    names, first, opening = ["passage", "doc_id", "place"], None, None
    for batch in batches:
        table = pa.Table.from_batches([batch.select(names)])
        if not table.num_rows:
            continue
        if first:
            table = pa.concat_tables([first, table])
        table = table.combine_chunks()
        passage, place = table["passage"].to_numpy(), table["place"].to_numpy()
        starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        leader = np.repeat(starts, np.diff(np.r_[starts, len(passage)]))
        docs, others = table["doc_id"], table["doc_id"].take(pa.array(leader))
        same = pc.fill_null(pc.equal(docs, others), False).to_numpy() | (
            docs.is_null().to_numpy() & others.is_null().to_numpy())
        repeated = ~same | (place - place[leader] >= gap)
        opening = passage[0] if opening is None else opening
        unsure = ~repeated & (passage == opening)
        unsure[0] &= first is None
        for role, rows in ((None, repeated), ("open", unsure)):
            at = pa.array(np.flatnonzero(rows))
            yield from table.take(at).append_column("source_id", others.take(at)).append_column(
                "role", pa.array([role] * len(at), pa.string())).combine_chunks().to_batches()
        first = table.slice(int(starts[-1]), 1)
    if first:
        yield from first.append_column("source_id", first["doc_id"]).append_column(
            "role", pa.array(["end"])).combine_chunks().to_batches()


def find_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that occur earlier in the corpus.

    Words are compared regardless of case and white space; earlier means with
    a smaller doc_id, or ``min_words`` words or more before in the same text.
    Of the suffixes of all texts, those at content-selected positions are
    looked at: each passage of ``min_words`` words has one that begins in it,
    with ``PREFIX`` words of it to the right.  Where these words repeat, the
    suffix is extended to the left and right to the passages it stands for,
    and these are sorted, so that equal passages
    are neighbours and each is compared with the first of them.  Returns
    doc_id, start and stop (of words in the text), n_words and source_id (a
    document that has its beginning earlier), merged where matches touch.  Null
    and short texts have none; rows that repeat a doc_id count as one document.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    span = min_words - PREFIX + 1
    if span < 1:
        raise ValueError(f"min_words must be at least {PREFIX}")
    corpus = texts(docs)

    def selected(text: bytes, codes: WordCodes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = codes.of(text.lower().split())
        hashes = windows(found, PREFIX)
        return found, hashes, minimisers(hashes, span)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch.column(0).to_pylist():
                _, hashes, at = selected(text, codes)
                found.append(hashes[np.unique(at)])
            yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64))], names=["suffix"])

    marks = spark.sparkContext.broadcast(mark_set(
        corpus.select("text").mapInArrow(prefixes, "suffix bigint").groupBy("suffix").count().where("count > 1")))

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, known = WordCodes(), marks.value
        for batch in batches:
            rows, passages, places = [], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for row, text in enumerate(batch.column(1).to_pylist()):
                found, hashes, at = selected(text, codes)
                starts = np.flatnonzero(marked(known, hashes)[at]) if len(at) else at
                if len(starts):
                    passages.append(windows(found, min_words)[starts])
                    places.append(starts)
                    rows.append(np.full(len(starts), row))
            yield pa.record_batch(
                [pa.array(np.concatenate(passages).view(np.int64)),
                 batch.column(0).take(pa.array(np.concatenate([np.empty(0, np.int64), *rows]))),
                 pa.array(np.concatenate(places).astype(np.int32))], names=["passage", "doc_id", "place"])

    # Ordering by document too spreads the copies of a very frequent passage over many tasks.
    array = (stored(corpus.mapInArrow(extended, f"passage bigint, doc_id {kind}, place int"), "passages")
             .repartitionByRange("passage", "doc_id", "place").sortWithinPartitions("passage", "doc_id", "place"))
    found = stored(array.mapInArrow(
        lambda batches: compare_neighbours(batches, min_words),
        f"passage bigint, doc_id {kind}, place int, source_id {kind}, role string"), "repeated-passages")
    # The few occurrences at the borders of parts meet the first one of any earlier part.
    ends = found.where("role = 'end'").groupBy("passage").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    late = found.where("role = 'open'").join(F.broadcast(ends), "passage").where(
        ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | (F.col("place") - F.col("first.place") >= min_words))
    matches = found.where("role is null").select("doc_id", "place", "source_id").union(
        late.select("doc_id", "place", "first.doc_id"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, stops, sources = [], [], [], []
            for row, places in enumerate(batch.column(1)):
                at = places.values.field("place").to_numpy()
                order = np.argsort(at, kind="stable")
                at = at[order]
                begins = np.flatnonzero(np.r_[True, np.diff(at) > min_words])
                rows += [row] * len(begins)
                starts.append(at[begins])
                stops.append(at[np.r_[begins[1:], len(at)] - 1] + min_words)
                sources.append(places.values.field("source_id").take(pa.array(order[begins])))
            of = batch.schema.field("doc_id").type
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 *(pa.array(np.concatenate([np.empty(0, np.int32), *x]), pa.int32()) for x in (starts, stops)),
                 pa.concat_arrays([pa.array([], of), *sources])], names=["doc_id", "start", "stop", "source_id"])

    return (matches.groupBy("doc_id").agg(F.collect_list(F.struct("place", "source_id")).alias("places"))
            .mapInArrow(merge, f"doc_id {kind}, start int, stop int, source_id {kind}")
            .select("doc_id", "start", "stop", (F.col("stop") - F.col("start")).alias("n_words"), "source_id"))


def repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier text has too."""
    return find_repeats(read(spark, source_dir, "documents"))
