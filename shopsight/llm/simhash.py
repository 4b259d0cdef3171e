"""Group near-duplicates by 64-bit fingerprints, through an inverted index of their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.components import connected, thinned
from shopsight.llm.corpus import read, stored, texts

BYTES = 8
LONG = 512  # fingerprints in a posting list that is compared as it is


def fingerprint(text: bytes, size: int = 3, seed: int = 42) -> int:
    """The bits that are set in over half of the XXH64 hashes of the text's word shingles.

    A-Z count as lower case.  Repeated shingles count each time; a text of
    fewer than ``size`` words is one shingle, and one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends[min(size, len(words)) - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends)], "<u8")
    ones = sum(np.unpackbits(hashes[i:i + 50_000].view(np.uint8).reshape(-1, BYTES), axis=1).sum(0, np.int64)
               for i in range(0, len(hashes), 50_000))
    return int(np.packbits(2 * ones > len(hashes)).view("<u8")[0])


def mask(places: tuple[int, ...]) -> int:
    """The bytes at these places, as a signed 64-bit integer."""
    return int(np.array([255 * (i in places) for i in range(BYTES)], np.uint8).view("<i8")[0])


def index_places(max_bits: int) -> dict[int, list[int]]:
    """Masks of the bytes by which fingerprints are listed, each with its wider masks.

    Fingerprints with at most ``max_bits`` different bits share all but so many
    bytes.  Of ``max_bits`` + 2 groups of bytes, they share two groups at
    least, which is what one list has in common.  The wider masks add every
    choice of further bytes, up to the guaranteed number.
    """
    groups = [tuple(g.tolist()) for g in np.array_split(np.arange(BYTES), max_bits + 2)]
    out = {}
    for a, b in combinations(groups, 2):
        rest = [i for i in range(BYTES) if i not in a + b]
        more = max(0, BYTES - max_bits - len(a + b))
        out[mask(a + b)] = [mask(a + b + c) for c in combinations(rest, more)]
    return out


def near_in_list(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in one posting list whose fingerprints are near.

    Tallies the bytes that each pair has in common, keeps pairs that reach the
    guaranteed number, and counts their different bits.
    """
    split, found = prints.view(np.uint8).reshape(-1, BYTES), []
    slab = max(1, 4_000_000 // len(prints))
    for start in range(0, len(prints), slab):
        tally = np.zeros((len(split[start:start + slab]), len(prints)), np.int8)
        for place in range(BYTES):
            tally += split[start:start + slab, place, None] == split[:, place]
        i, j = np.nonzero(tally >= BYTES - max_bits)
        i, j = i[i + start < j] + start, j[i + start < j]
        near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
        found.append((i[near], j[near]))
    return tuple(map(np.concatenate, zip(*found)))


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places, the smallest one that the pairs a, b lead to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        nearer = root.copy()
        np.minimum.at(nearer, a, least)
        np.minimum.at(nearer, b, least)
        nearer = nearer[nearer]
        if (nearer == root).all():
            return root
        root = nearer


def link_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges a, b between near fingerprints of the distinct ``prints``; those
    that are left out lie within the same component."""
    places = index_places(max_bits)
    index = prints.select("print", F.explode(F.array(*map(F.lit, places))).alias("mask")).withColumn(
        "shared", F.col("print").bitwiseAND(F.col("mask")))
    sizes = index.groupBy("mask", "shared").agg(F.count("*").alias("size")).where("size > 1")
    # A long list is dealt out by further bytes; what is left then differs in max_bits bytes only.
    masks = F.coalesce(*(F.when((F.col("size") > LONG) & (F.col("mask") == m), F.array(*map(F.lit, wider)))
                         for m, wider in places.items()), F.array("mask"))
    lists = (index.join(sizes, ["mask", "shared"]).select("print", F.explode(masks).alias("mask"))
             .groupBy("mask", F.col("print").bitwiseAND(F.col("mask")).alias("shared"))
             .agg(F.collect_set("print").alias("prints")).where(F.size("prints") > 1))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for found in batch.column(0):
                members = np.sort(found.values.to_numpy())
                root = local_roots(len(members), *near_in_list(members.view(np.uint64), max_bits))
                linked = root != np.arange(len(members))
                nodes.append(members[linked])
                roots.append(members[root[linked]])
            yield pa.record_batch([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(roots))],
                                  names=["a", "b"])

    return lists.select("prints").mapInArrow(link, "a bigint, b bigint")


def group_by_fingerprint(docs: DataFrame, size: int = 3, max_bits: int = 2) -> DataFrame:
    """Each document's fingerprint and component.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits.  Returns doc_id, fingerprint (16 hexadecimal digits) and component_id
    (the smallest doc_id that links lead to, itself included).  Null texts and
    texts without words have fingerprint zero and are linked like any other.
    Rows that repeat a doc_id are judged by their own texts; null ids are never
    the smallest.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, size) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "print"])

    described = stored(texts(docs).mapInArrow(describe, f"doc_id {kind}, print bigint"), "fingerprints")
    distinct = described.groupBy("print").agg(F.min("doc_id").alias("least")).checkpoint()
    labels = connected(thinned(link_prints(distinct, max_bits)))
    known = distinct.join(labels.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("label", "print").alias("label"))
    smallest = known.groupBy("label").agg(F.min("least").alias("component_id"))
    return described.join(known.join(smallest, "label").select("print", "component_id"), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def fingerprint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return group_by_fingerprint(read(spark, source_dir, "documents"))
