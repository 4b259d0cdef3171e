"""Find documents that hold benchmark questions, also with other numbers and names."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.corpus import WordCodes, read, texts, unused_name, windows

# Units of measure that may be exchanged for one another in a re-used question.
UNITS = set("""mm cm m km kg g mg lb lbs oz ml l litre litres liter liters inch inches foot feet yard
yards mile miles metre metres meter meters gram grams kilogram kilograms pound pounds ounce ounces
second seconds minute minutes hour hours day days week weeks month months year years dollar dollars
euro euros cent cents percent % $ € £ °c °f kmh mph""".split())
PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in "%$") + "“”„‘’«»¿¡…–—"
NUMBER, UNIT, NAME = 1, 2, 3  # types of slots; 0 is a literal word
BUCKET_BITS = 22


class Template(WordCodes):
    """Reads words as template tokens.

    A word's code packs four things: 60 bits that tell literal words apart,
    whether it closes a sentence, and its type.  A word that may be a name is
    one only inside a sentence, which :func:`template` sees from the context.
    """

    def __missing__(self, word: bytes) -> int:
        text = word.decode(errors="replace")
        bare = text.strip(PUNCTUATION)
        if any(map(str.isdigit, bare)) and all(c.isdigit() or c in ".,:/-+%$" for c in bare):
            kind = NUMBER
        elif bare.lower() in UNITS:
            kind = UNIT
        else:
            kind = NAME if bare[:1].isupper() else 0
        closes = text.rstrip("\"')]”»")[-1:] in (".", "!", "?", ":")
        code = xxhash.xxh3_64_intdigest((bare.lower() or text).encode())
        if len(self) >= self.limit:
            self.clear()
        self[word] = code = code >> 4 << 4 | closes << 3 | kind
        return code


def template(words: list[bytes], codes: Template) -> tuple[np.ndarray, np.ndarray]:
    """The template token and the slot value of each word.

    Literal words are their own token and have value 0; every slot of one type
    is the same token, whatever its value.
    """
    found = codes.of(words)
    value, kind = found >> np.uint64(4), found & np.uint64(7)
    opens = np.r_[True, found[:-1] >> np.uint64(3) & np.uint64(1) == 1][:len(found)]
    kind = np.where((kind == NAME) & opens, 0, kind).astype(np.uint64)
    return np.where(kind == 0, value << np.uint64(4), kind), np.where(kind == 0, 0, value).astype(np.uint64)


def template_windows(tokens: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each window of ``size`` words.

    More than half of its words must be literal, and more than half of ``least``.
    """
    hashes = windows(tokens, size)
    literal = np.convolve(tokens > NAME, np.ones(size, int), "valid") if len(hashes) else hashes
    at = np.flatnonzero(literal * 2 > max(size, least))
    return hashes[at], at


FIELDS = "window bigint, id {kind}, position int, whole int, slots array<bigint>"


def windows_of(table: DataFrame, size: int, only: np.ndarray | None = None,
               lengths: list[int] | None = None) -> DataFrame:
    """Template windows of the column ``text``, with the values of their slots.

    ``only`` marks hash buckets: windows of other buckets are left out.
    Windows of each of the ``lengths`` are added, once as templates, if enough
    words are literal, and once with every word as it is; ``whole`` tells
    their length and is 0 for others.  Without ``lengths``, a text that has no
    window of ``size`` words gets those that hold all of it.
    """
    wanted = None if only is None else table.sparkSession.sparkContext.broadcast(np.packbits(only))
    kind = table.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Template()
        marks = None if wanted is None else np.unpackbits(wanted.value).view(bool)
        for batch in batches:
            ids, hashes, positions, sizes, slots = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                words = text.split()
                tokens, values = template(words, codes)
                parts = [(0, values, *template_windows(tokens, size, size))]
                whole = lengths
                if whole is None:
                    whole = [len(words)] if words and not len(parts[0][2]) else []
                if whole:
                    plain = np.where(tokens > NAME, tokens, values << np.uint64(4))
                for length in whole:
                    exact = windows(plain, length)
                    parts += [(length, values, *template_windows(tokens, length, size)),
                              (length, values[:0], exact, np.arange(len(exact)))]
                for length, fill, found, at in parts:
                    if marks is not None:
                        hit = marks[found >> np.uint64(64 - BUCKET_BITS)]
                        found, at = found[hit], at[hit]
                    if len(found):
                        ids.append(np.full(len(found), row))
                        hashes.append(found.view(np.int64))
                        positions.append(at)
                        sizes.append(np.full(len(found), length))
                        own = [fill[i:i + (length or size)] for i in at]
                        slots += [value[value > 0].astype(np.int64) for value in own]
            if ids:
                yield pa.record_batch(
                    [pa.array(np.concatenate(hashes)),
                     batch.column(0).take(pa.array(np.concatenate(ids))),
                     pa.array(np.concatenate(positions).astype(np.int32)),
                     pa.array(np.concatenate(sizes).astype(np.int32)),
                     pa.array(slots, pa.list_(pa.int64()))],
                    names=["window", "id", "position", "whole", "slots"])

    return table.select("id", "text").mapInArrow(find, FIELDS.format(kind=kind))


def consistent(windows: list[dict]) -> list[int]:
    """Places of the windows of an item whose slots are filled consistently.

    The ``windows`` (at, own, slots) lie at one distance between item and document.
    Each value of the item stands for the value that most windows give it
    (ties: its own, else the smallest).  Windows that give another one are left
    out, unless all their slots have the item's own values.
    """
    votes = Counter(pair for w in windows for pair in set(zip(w["own"], w["slots"])))
    meant: dict[int, tuple] = {}
    for (own, value), n in votes.items():
        meant[own] = max(meant.get(own, (0,)), (n, value == own, -value))
    return [w["at"] for w in windows if w["own"] == w["slots"] or all(
        meant[own][2] == -value for own, value in zip(w["own"], w["slots"]))]


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 8, min_share: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Texts are read as templates: numbers, units and names inside sentences
    become typed slots.  A document holds an item if at least ``min_share`` of
    the item's windows of ``size`` words occur in it.  Windows with the item's
    own slot values always count.  Of those with other values, at one distance
    between the texts, the ones count that agree with the majority on what each
    value of the item stands for.  An item that is too
    short for a window, or has too few literal words in each, is one window as
    a whole; its numbers, units and names may differ only if more than
    half of its words, and of ``size``, are literal.  Returns doc_id, item_id, windows (matched) and share.
    Texts without words match nothing; repeated rows of an id count once.
    """
    @F.arrow_udf("array<int>")
    def counted(aligned: pa.Array) -> pa.Array:
        return pa.array(map(consistent, aligned.to_pylist()), pa.list_(pa.int32()))

    items = windows_of(benchmark.select(F.col("item_id").alias("id"), F.coalesce(
        "text", F.lit("")).cast("binary").alias("text")), size)
    # Marks of fixed size tell which windows can be in the benchmark, however large that is.
    bucket = F.shiftrightunsigned("window", 64 - BUCKET_BITS)
    marks = np.zeros(1 << BUCKET_BITS, bool)
    lengths = set()
    for place, length in items.select(bucket, "whole").distinct().toLocalIterator():
        marks[place] = True
        lengths.add(length)
    found = windows_of(texts(docs).withColumnRenamed("doc_id", "id"), size, marks, sorted(lengths - {0}))
    items = items.select("window", "whole", F.col("id").alias("item_id"), F.col("position").alias("at"),
                         F.col("slots").alias("own"))
    total = items.groupBy("item_id").agg(F.countDistinct("at").alias("total"))
    aligned = (found.join(items, ["window", "whole"])
               .groupBy(F.col("id").alias("doc_id"), "item_id", F.col("position") - F.col("at"))
               .agg(F.collect_set(F.struct("at", "own", "slots")).alias("windows")))
    return (aligned.select("doc_id", "item_id", F.explode(counted("windows")).alias("at"))
            .groupBy("doc_id", "item_id").agg(F.countDistinct("at").alias("windows"))
            .join(total, "item_id")
            .withColumn("share", F.col("windows") / F.col("total"))
            .where(F.col("share") >= min_share).select("doc_id", "item_id", "windows", "share"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item.

    Rows with a null doc_id are judged together, as one document.
    """
    own = unused_name(docs)
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias(own)).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col(own)), "left_anti")


def leak_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
