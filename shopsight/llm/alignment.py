"""Align the tokens that two tokenizers make of the same texts.

Both cut a text's bytes into tokens.  Where tokens of both end, a group of
aligned tokens ends.  The result for a range of bytes is a :class:`Fragment`;
fragments of neighbouring ranges join to that of both, in any order of joining,
so a very long text is aligned by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopsight.llm.bpe import byte_letters, tokenizer_content
from shopsight.llm.corpus import read, stored, texts
from shopsight.llm.language_model import summed
from shopsight.llm.token_counts import PRE_TOKEN

LONG_TEXT, RANGE = 65_536, 32_768  # bytes of a text that is aligned in ranges, and of a range
FAN_IN = 8  # fragments that one task joins at a time
HEAD_PAIRS = 500_000  # token pairs that every task has at hand


class BytePairs:
    """A byte-level vocabulary, from the content of its tokenizers file.

    Strings of special tokens are plain text.  A vocabulary whose ids follow
    its merges can be read by the faster of two libraries; that one can't take
    very long white space, so long texts go to the other.
    """

    def __init__(self, file_text: str):
        self.file_text, model = file_text, json.loads(file_text)
        special = {t["content"] for t in model["added_tokens"]}
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i
                 for token, i in model["model"]["vocab"].items() if token not in special}
        merged = [ranks.get(bytes(map(byte_of.__getitem__, "".join(pair)))) for pair in
                  (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])]
        self.fast = merged == sorted(ranks.values())[256:] and tiktoken.Encoding(
            "vocabulary", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.strings = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.strings[i] = token

    @cached_property
    def library(self) -> Tokenizer:
        found = Tokenizer.from_str(self.file_text)
        found.encode_special_tokens = True
        return found

    def encode(self, found: list[str]) -> list[list[int]]:
        """Ids of each text."""
        return [self.fast.encode_ordinary(text) if self.fast and len(text) <= 2 * LONG_TEXT
                else self.library.encode(text, add_special_tokens=False).ids for text in found]


class Pieces:
    """A sentencepiece vocabulary, from the base64 text of its model file.

    Texts start with a space, which the library adds itself.  No token may go
    on from one word to the space before the next, so each distinct word, with
    the spaces before it, is encoded once and remembered.
    """

    WORD = re.compile(" +[^ ]*")

    def __init__(self, model: str, limit: int = 100_000):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=base64.b64decode(model))
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("vocabularies with tokens across words are not supported")
        self.strings = [bytes([int(piece[3:5], 16)]) if self.library.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.limit, self.known = limit, {}

    def encode(self, found: list[str]) -> list[list[int] | None]:
        """Ids of each text; None if they don't spell it."""
        words = [self.WORD.findall(text) for text in found]
        if len(self.known) > self.limit:
            self.known.clear()
        new = list({word for each in words for word in each if word not in self.known})
        for word, ids in zip(new, self.library.encode([word[1:] for word in new], num_threads=1)):
            # The library makes nothing of an empty text, where the space before it is a token.
            ids = ids or [self.library.piece_to_id("▁")]
            self.known[word] = ids if b"".join([self.strings[i] for i in ids]) == word.encode() else None
        out = []
        for each in words:
            parts = [self.known[word] for word in each]
            out.append(None if None in parts else list(chain.from_iterable(parts)))
        return out


Tokens = tuple[np.ndarray, np.ndarray]  # ids, and the byte at which each token ends
NONE: Tokens = (np.empty(0, np.int64), np.empty(0, np.int64))


@dataclass
class Fragment:
    """The alignment of a range of ``size`` bytes.

    ``head``: the tokens of either kind up to the first place where both end,
    which may belong to a group that began earlier; all tokens, if there is no
    such place (``closed`` is false).  ``tail``: those after the last such
    place.  ``groups`` are the complete ones between, as text, and ``links``
    their pairs of overlapping tokens.
    """

    size: int = 0
    closed: bool = False
    head: tuple[Tokens, Tokens] = (NONE, NONE)
    groups: list[bytes] = field(default_factory=list)
    links: list[np.ndarray] = field(default_factory=list)
    counts: np.ndarray = field(default_factory=lambda: np.zeros(3, np.int64))
    tail: tuple[Tokens, Tokens] = (NONE, NONE)


def ending(tokens: tuple[Tokens, Tokens], after: int, until: int) -> tuple[Tokens, Tokens]:
    """The tokens whose ends lie behind the byte ``after`` and not behind ``until``."""
    places = [slice(*np.searchsorted(ends, [after, until], "right")) for _, ends in tokens]
    return tuple((ids[at], ends[at]) for (ids, ends), at in zip(tokens, places))


def joined(left: Tokens, right: Tokens, by: int) -> Tokens:
    """Both lists of tokens as one; those on the right lie ``by`` bytes further on."""
    return np.concatenate([left[0], right[0]]), np.concatenate([left[1], right[1] + by])


class Aligner:
    """Aligns the tokens of two vocabularies, given as lists of their tokens' bytes."""

    def __init__(self, first: BytePairs, second: Pieces):
        self.both = first, second
        self.sizes = [np.array([*map(len, t.strings)]) for t in self.both]
        # The ids as text, with the mark that follows inside or at the end of a group's half.
        self.marked = [b"%d%c" % (i, mark) for t, marks in zip(self.both, (b",|", b",;"))
                       for i in range(len(t.strings)) for mark in marks]

    def encode(self, found: list[str]) -> Iterator[tuple[Tokens, Tokens] | None]:
        """Tokens of each text; None where the second kind don't spell it, as byte-level ones always do."""
        for a, b in zip(*(t.encode(found) for t in self.both)):
            ids = None if b is None else (np.array(a, np.int64), np.array(b, np.int64))
            yield ids and tuple((i, np.cumsum(size[i])) for i, size in zip(ids, self.sizes))

    def close(self, tokens: tuple[Tokens, Tokens], borders: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Complete groups as text, and the links in them, for tokens whose ends
        include all ``borders`` between groups and end with the last."""
        (a, a_ends), (b, b_ends) = tokens
        group = np.concatenate([2 * np.searchsorted(borders, a_ends), 2 * np.searchsorted(borders, b_ends) + 1])
        order = np.argsort(group, kind="stable")
        last = np.append(np.diff(group[order]) > 0, True)
        codes = np.concatenate([2 * a, 2 * (b + len(self.sizes[0]))])[order] + last
        # Between two ends of either kind lies one token of each, and every overlap has one such place.
        ends = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        return b"".join(map(self.marked.__getitem__, codes.tolist())), links

    def fragment(self, tokens: tuple[Tokens, Tokens], size: int) -> Fragment:
        """The fragment of a range, from the tokens that end in it."""
        borders = np.intersect1d(tokens[0][1], tokens[1][1], assume_unique=True)
        if not len(borders):
            return Fragment(size, head=tokens)
        out = Fragment(size, True, ending(tokens, -1, borders[0]), tail=ending(tokens, borders[-1], size))
        if len(borders) > 1:
            self.add(out, ending(tokens, borders[0], borders[-1]), borders[1:])
        return out

    def add(self, to: Fragment, tokens: tuple[Tokens, Tokens], borders: np.ndarray) -> None:
        """Add complete groups at the end of a fragment's groups."""
        text, links = self.close(tokens, borders)
        to.groups.append(text)
        to.links.append(links)
        to.counts = to.counts + [len(tokens[0][0]), len(tokens[1][0]), len(borders)]

    def join(self, left: Fragment | None, right: Fragment | None) -> Fragment | None:
        """The fragment of two neighbouring ranges; None if one has no tokens that spell it.

        Associative, with ``Fragment()`` as neutral element.
        """
        if left is None or right is None:
            return None
        between = tuple(joined(a, b, left.size) for a, b in zip(
            left.tail if left.closed else left.head, right.head))
        size = left.size + right.size
        if not left.closed:
            tail = tuple((ids, ends + left.size) for ids, ends in right.tail)
            return Fragment(size, right.closed, between, right.groups, right.links, right.counts, tail)
        out = Fragment(size, True, left.head, [*left.groups], [*left.links], left.counts, between)
        if right.closed:
            self.add(out, between, between[0][1][-1:])
            out.groups += right.groups
            out.links += right.links
            out.counts = out.counts + right.counts
            out.tail = tuple((ids, ends + left.size) for ids, ends in right.tail)
        return out

    def whole(self, found: Fragment | None) -> tuple[np.ndarray, bytes, np.ndarray]:
        """Numbers of tokens of either kind and of groups, the groups as text, and
        the links, of a whole text's fragment; zeros for None and no tokens."""
        if found is None or not found.closed:
            return np.zeros(3, np.int64), b"", NONE[0]
        first = Fragment()
        self.add(first, found.head, found.head[0][1][-1:])
        return (first.counts + found.counts, b"".join(first.groups + found.groups)[:-1],
                np.concatenate(first.links + found.links))


@lru_cache(maxsize=1)
def loaded(file_text: str, model: str) -> Aligner:
    """The worker's own aligner, as its tables take a second to build."""
    return Aligner(BytePairs(file_text), Pieces(model))


CUT = re.compile(rb"(?<=[!-~]) ")  # neither tokenizer has tokens across such a place


def ranges(text: bytes, size: int = RANGE) -> list[bytes]:
    """The text in ranges of about ``size`` bytes, cut before the space after an
    ASCII character.  Text without such places stays whole."""
    cuts = [0]
    while found := CUT.search(text, cuts[-1] + size):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
           "pairs array<bigint>, times array<int>")


def packed(keys: list[pa.Array], names: list[str], found: list[tuple]) -> pa.RecordBatch:
    """A batch of rows with the columns in ``ALIGNED`` after ``keys``."""
    numbers = np.array([counts for counts, _, _ in found], np.int64).reshape(-1, 3)
    distinct = [np.unique(links, return_counts=True) for _, _, links in found]
    stops = pa.array(np.cumsum([0, *(len(pairs) for pairs, _ in distinct)]), pa.int32())
    lists = [pa.ListArray.from_arrays(stops, pa.array(np.concatenate([empty, *(d[i] for d in distinct)]).astype(kind)))
             for i, (empty, kind) in enumerate([(NONE[0], np.int64), (NONE[0], np.int32)])]
    digests = [hashlib.sha256(groups).hexdigest() if groups else "" for _, groups, _ in found]
    return pa.record_batch([*keys, *map(pa.array, numbers.T), pa.array([len(x) for _, _, x in found], pa.int64()),
                            pa.array(digests, pa.string()), *lists],
                           names=names + [c.split()[0] for c in ALIGNED.split(", ")])


def align_documents(docs: DataFrame, file_text: str, model: str, step: int = 128) -> DataFrame:
    """doc_id and the columns in ``ALIGNED`` of every row of ``docs``, stored.

    ``pairs`` are the distinct linked pairs of tokens, ``times`` how often each
    occurs.  Ranges of long texts are aligned by different tasks, whose
    fragments are joined a few at a time.
    """
    kind, corpus = docs.schema["doc_id"].dataType.simpleString(), texts(docs)

    def fragments(parts: list[bytes]) -> Iterator[Fragment | None]:
        to = loaded(file_text, model)
        for part, tokens in zip(parts, to.encode([part.decode(errors="replace") for part in parts])):
            yield tokens and to.fragment(tokens, len(part))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to = loaded(file_text, model)
        for batch in batches:
            for start in range(0, batch.num_rows, step):  # keeps the tokens that are held at once few
                part = batch.slice(start, step)
                found = fragments([b" " * (len(text) > 0) + text for text in part.column(1).to_pylist()])
                yield packed([part.column(0)], ["doc_id"], [to.whole(f) for f in found])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(batch.column(0), batch.column(1), batch.column(2).to_pylist()):
                parts = ranges(b" " + text)
                yield pa.record_batch(
                    [pa.array([row.as_py()] * len(parts), pa.int64()), pa.array([doc_id.as_py()] * len(parts), doc_id.type),
                     pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                    names=["row", "doc_id", "place", "part"])

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns[:3], pa.array(map(pickle.dumps, fragments(
                batch.column(3).to_pylist())), pa.binary())], names=["row", "doc_id", "place", "fragment"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to = loaded(file_text, model)
        for batch in batches:
            found = [pickle.dumps(reduce(to.join, (pickle.loads(part["fragment"]) for part in parts)))
                     for parts in batch.column(3).to_pylist()]
            yield pa.record_batch([*batch.columns[:3], pa.array(found, pa.binary())],
                                  names=["row", "doc_id", "place", "fragment"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to = loaded(file_text, model)
        for batch in batches:
            for start in range(batch.num_rows):
                yield packed([batch.column(0).slice(start, 1)], ["doc_id"],
                             [to.whole(pickle.loads(batch.column(1)[start].as_py()))])

    short = corpus.where(F.octet_length("text") <= LONG_TEXT).mapInArrow(align, f"doc_id {kind}, {ALIGNED}")
    keys = f"row bigint, doc_id {kind}, place int"
    parts = stored(corpus.where(F.octet_length("text") > LONG_TEXT)
                   .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
                   .mapInArrow(cut, f"{keys}, part binary"), "text-ranges")
    found = parts.repartition("row", "place").mapInArrow(begin, f"{keys}, fragment binary")
    last = parts.agg(F.max("place")).first()[0] or 0
    while last:
        found = (found.groupBy("row", F.expr(f"place div {FAN_IN}").cast("int").alias("above"))
                 .agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(
                     F.struct("place", "fragment"))).alias("parts"))
                 .select("row", "doc_id", F.col("above").alias("place"), "parts")
                 .mapInArrow(join, f"{keys}, fragment binary"))
        last //= FAN_IN
    long = found.select("doc_id", "fragment").mapInArrow(finish, f"doc_id {kind}, {ALIGNED}")
    return stored(short.union(long).select(F.monotonically_increasing_id().alias("row"), "*"), "aligned-tokens")


def count_pairs(aligned: DataFrame, flush: int = 4_000_000) -> DataFrame:
    """For each linked pair of tokens, the number of texts (``docs``) that have
    it, and whether no pair of the same first token is in more (``best``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            pairs, counts = summed(np.r_[pairs, new], np.r_[counts, n])
            if len(pairs) > flush:
                yield from sent(pairs, counts)
                pairs, counts = pairs[:0], counts[:0]
        yield from sent(pairs, counts)

    def sent(pairs: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(pairs), 100_000):
            yield pa.record_batch([pa.array(pairs[i:i + 100_000]), pa.array(counts[i:i + 100_000])],
                                  names=["pair", "docs"])

    found = stored(aligned.select("pairs").mapInArrow(count, "pair bigint, docs bigint")
                   .groupBy("pair").agg(F.sum("docs").alias("docs")), "token-pairs")
    first = F.shiftright("pair", 32)
    most = found.groupBy(first.alias("first")).agg(F.max("docs").alias("most"))
    return found.withColumn("first", first).join(most, "first").select(
        "pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, file_text: str, model: str) -> DataFrame:
    """How the tokens of two tokenizers correspond, for every row of ``docs``.

    ``file_text`` is the content of a byte-level tokenizers file, ``model`` a
    sentencepiece model in base64.  Both read the text after one space.  Tokens
    are linked where their bytes overlap.  Returns doc_id, n_a and n_b (tokens
    of each), n_groups, n_links, n_best (links whose pair of tokens is in as
    many texts as any pair of the same first token), count_sum (over the links,
    the number of texts that have their pair) and groups_sha256, the digest of
    the groups as text (``a1,a2|b1;a3|b2``).  A text that is null or empty,
    or that the tokens don't spell, has zeros and an empty digest; rows that
    repeat a doc_id count as texts of their own.
    """
    aligned = align_documents(docs, file_text, model)
    pairs = stored(count_pairs(aligned), "counted-pairs")
    # The most common pairs are summed where the links are read; only others travel to a join.
    head = pairs.orderBy(F.desc("docs"), "pair").limit(HEAD_PAIRS).toArrow().sort_by("pair")
    common = docs.sparkSession.sparkContext.broadcast(tuple(c.to_numpy() for c in head.columns))
    keys = [c for c in aligned.columns if c not in ("pairs", "times")]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs_with, best = common.value
        for batch in batches:
            lists = batch.column(len(keys))
            pairs, times = lists.flatten().to_numpy(), batch.column(len(keys) + 1).flatten().to_numpy()
            stops = np.cumsum([0, *(len(x) for x in lists)])
            at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = []
            for value in (best, docs_with):
                each = np.zeros(len(pairs), np.int64)
                each[hit] = times[hit] * value[at[hit]]
                sums.append(np.diff(np.r_[0, np.cumsum(each)][stops]))
            others = pa.StructArray.from_arrays([pa.array(pairs[~hit]), pa.array(times[~hit])], ["pair", "times"])
            rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(~hit)][stops], pa.int32()), others)
            yield pa.record_batch([*batch.columns[:len(keys)], *map(pa.array, sums), rare],
                                  names=[*keys, "n_best", "count_sum", "rare"])

    kinds = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in keys)
    scored = stored(aligned.select(*keys, "pairs", "times").mapInArrow(
        add, f"{kinds}, n_best bigint, count_sum bigint, rare array<struct<pair: bigint, times: int>>"), "scored-links")
    rest = (scored.select("row", F.explode("rare").alias("rare")).select("row", "rare.*").join(pairs, "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                F.sum(F.col("times") * F.col("docs")).alias("more")))
    complete = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).cast("long").alias(name)
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", complete("n_best", "more_best"),
        complete("count_sum", "more"), "groups_sha256")


def model_content(name: str, folder: str | None = None) -> str:
    """A sentencepiece model file in base64; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return base64.b64encode(file.read()).decode()


def alignment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alignment of every document's byte-level tokens with its word pieces."""
    return align_tokens(read(spark, source_dir, "documents"), tokenizer_content("byte_bpe_50k.json"),
                        model_content("piece_bpe_32k.model"))
