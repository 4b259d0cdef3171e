"""Similarity join of texts on word shingles, with a MinHash LSH forest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.components import connected, thinned
from shopsight.llm.corpus import WordCodes, mix, read, texts, unused_name, windows

TREES, LONGEST = 12, 6  # tries of the forest, and hashes in the longest label
BLOCK = 256  # texts that are compared with one another at once
_FACTORS = mix(np.arange(1, TREES * LONGEST + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: bytes, codes: WordCodes, size: int) -> np.ndarray:
    """Distinct hashes, in order, of all runs of ``size`` words, regardless of
    case; a shorter text is one run, and one without words has none."""
    found = codes.of(text.lower().split())
    return np.unique(windows(found, min(size, len(found)) or 1))


def labels(found: np.ndarray) -> np.ndarray:
    """The text's label in every trie: one byte for each of its min-hashes."""
    least = np.full(len(_FACTORS), ~np.uint64(0))
    for i in range(0, len(found), 4096):  # keeps the products of a very long text small
        np.minimum(least, (found[i:i + 4096] * _FACTORS[:, None]).min(axis=1), out=least)
    return (mix(least) & np.uint64(255)).astype(np.uint8).reshape(TREES, LONGEST)


def prefix_length(similarity: float, recall: float) -> int:
    """Shorten the matched prefix until pairs of this similarity meet in some
    trie with at least the wanted probability."""
    length = LONGEST
    while length > 1 and 1 - (1 - similarity ** length) ** TREES < recall:
        length -= 1
    return length


def compare(sets: list[np.ndarray], similarity: float, left: np.ndarray) -> np.ndarray:
    """Which pairs of sets reach the Jaccard similarity, as a square of booleans.

    ``left`` tells the two sides apart: only pairs across are compared, or
    all if there is one side.
    """
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    stops = np.cumsum(sizes)
    linked = np.zeros((len(sets), len(sets)), bool)
    one_side = left.all() or not left.any()
    others = slice(None) if one_side else ~left
    columns = np.arange(len(sets)) if one_side else np.flatnonzero(~left)
    members = ids if one_side else np.concatenate(
        [ids[stops[i] - sizes[i]:stops[i]] for i in columns])
    begins = np.cumsum(sizes[others]) - sizes[others]
    held = np.zeros(ids.max() + 1, np.int32)
    for i in range(len(sets)) if one_side else np.flatnonzero(left):
        own = ids[stops[i] - sizes[i]:stops[i]]
        held[own] = 1
        shared = np.add.reduceat(held[members], begins)
        held[own] = 0
        linked[i, columns] = shared >= similarity * (sizes[i] + sizes[columns] - shared) - 1e-9
    np.fill_diagonal(linked, False)
    return linked | linked.T


def find_near_duplicates(docs: DataFrame, similarity: float = 0.8, size: int = 5,
                         recall: float = 0.99) -> DataFrame:
    """Each document's class of near-duplicates.

    Texts are linked if the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``similarity``; such pairs are found with probability
    ``recall`` or more, and every link is verified.  Returns doc_id, class_id
    (the smallest doc_id that links lead to), n_links (other distinct texts it
    is linked with) and n_copies (other documents with the same shingles).
    Texts without words, null ones too, are copies of one another.
    """
    kind, length = docs.schema["doc_id"].dataType.simpleString(), prefix_length(similarity, recall)
    corpus = texts(docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            found = [shingles(text, codes, size) for text in batch.column(1).to_pylist()]
            tries = [[bytes([t]) + label[:length].tobytes() for t, label in enumerate(labels(s))]
                     if len(s) else [] for s in found]
            yield pa.record_batch(
                [batch.column(0), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in found]),
                 pa.array(tries, pa.list_(pa.binary()))], names=["doc_id", "text_id", "tries"])

    described = corpus.mapInArrow(
        describe, f"doc_id {kind}, text_id binary, tries array<binary>").checkpoint()
    # Equal texts are one from here on, so that groups of copies cost nothing.
    distinct = described.groupBy("text_id").agg(F.min(F.struct("doc_id", "tries")).alias("first"),
                                                F.count("*").alias("n"))
    members = distinct.select("text_id", F.explode("first.tries").alias("leaf"))
    hubs = members.groupBy("leaf").agg(F.min("text_id").alias("hub"), F.max("text_id").alias("last")
                                       ).where("hub != last").select("leaf", "hub")
    met = connected(thinned(members.join(hubs, "leaf").where("text_id != hub").select(
        F.col("text_id").alias("a"), F.col("hub").alias("b"))))

    # A large group is cut into blocks; every two blocks meet in a cell of their own.
    groups = met.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    chosen = (distinct.select("text_id", "first.doc_id")
              .join(met.withColumnRenamed("node", "text_id"), "text_id").join(groups, "label"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            found = [shingles(text, codes, size).tobytes() for text in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(found, pa.binary()), *batch.columns[1:]],
                                  names=["shingles", "text_id", "label", "block", "blocks"])

    cells = (corpus.join(chosen, "doc_id")
             .select("text", "text_id", "label",
                     F.expr("cast(pmod(xxhash64(text_id), blocks) as int)").alias("block"), "blocks")
             .mapInArrow(sets, "shingles binary, text_id binary, label binary, block int, blocks int")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))

    def verify(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("text_id")
        ids = cell.column("text_id").to_pylist()
        keep = [i for i, x in enumerate(ids) if i == 0 or ids[i - 1] != x]  # a repeated doc_id
        block = cell.column("block").to_numpy()[keep]
        linked = compare([np.frombuffer(s, np.uint64) for s in
                          cell.column("shingles").take(pa.array(keep)).to_pylist()], similarity,
                         block == cell.column("low")[0].as_py())
        root = np.arange(len(keep))
        while True:  # the smallest text that links inside this cell lead to
            nearer = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
            if (nearer == root).all():
                break
            root = nearer
        if cell.column("low")[0].as_py() != cell.column("high")[0].as_py() and len(set(block)) == 1:
            linked[:] = False  # the other block is empty, and this one has a cell of its own
        return pa.table({"text_id": [ids[i] for i in keep], "links": linked.sum(axis=1),
                         "root": [ids[keep[r]] for r in root]})

    links = cells.groupBy("label", "low", "high").applyInArrow(
        verify, "text_id binary, links bigint, root binary").where("links > 0").checkpoint()
    classes = connected(thinned(links.select(F.col("text_id").alias("a"), F.col("root").alias("b"))))
    counts = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    known = (distinct.select("text_id", "first.doc_id", "n")
             .join(counts, "text_id", "left")
             .join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
             .select("text_id", F.col("doc_id").alias("least"), "n", "links",
                     F.coalesce("label", "text_id").alias("label")))
    smallest = known.groupBy("label").agg(F.min("least").alias("class_id"))
    return (described.select("doc_id", "text_id").join(known.join(smallest, "label"), "text_id")
            .select("doc_id", "class_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    (F.col("n") - 1).alias("n_copies")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without near-duplicates of a document
    with a smaller doc_id.  Rows that share a doc_id stay or go together."""
    own = unused_name(docs)
    gone = find_near_duplicates(docs).where("doc_id != class_id").select(F.col("doc_id").alias(own))
    return docs.join(gone.distinct(), F.col("doc_id") == F.col(own), "left_anti")


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class, links and copies of every document."""
    return find_near_duplicates(read(spark, source_dir, "documents"))
