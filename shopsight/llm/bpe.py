"""Byte-pair encoding by dynamic programming over prefixes, and decoding."""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.corpus import read

END = "\0"  # stands for the end-of-word mark, which is several characters in the file


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the letters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Encoder(dict):
    """Encodes words with the vocabulary and merges of a tokenizer file.

    Maps a run of bytes without white space to its token ids as packed
    little-endian 32-bit integers.  Words are remembered in two generations
    of ``limit`` entries: when one is full, the older is forgotten.
    """

    def __init__(self, file_text: str, limit: int = 300_000):
        super().__init__()
        file = json.loads(file_text)
        model, steps = file["model"], [s["type"] for s in file["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or file["decoder"] or not model[
                "end_of_word_suffix"]:
            raise ValueError("only lower-casing vocabularies with word ends are supported")
        suffix = model["end_of_word_suffix"]
        self.limit, self.older = limit, {}
        self.letters = byte_letters()
        self.pattern = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        inner = lambda token: token.removesuffix(suffix) + END * token.endswith(suffix)
        self.ids = {inner(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.merges = {tuple(map(inner, pair)): rank for rank, pair in enumerate(model["merges"])}
        self.halves = {t: h for t in self.ids if (h := self.last_merge(t)) is not None}
        self.automaton = ahocorasick.Automaton()
        for token in self.halves:
            self.automaton.add_word(token, (len(token), token))
        self.automaton.make_automaton()
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.strings = {i: t.encode() for t, i in {**model["vocab"], **self.special}.items()}

    def last_merge(self, token: str) -> tuple[str, ...] | None:
        """The two pieces from which merging its letters makes the token at
        last; () for a single letter, None if the merges never make it."""
        parts = [*token.removesuffix(END)]
        parts[-1] += END * token.endswith(END)
        last: tuple[str, ...] = ()
        while len(parts) > 1:
            last = min(zip(parts, parts[1:]), key=lambda pair: self.merges.get(pair, np.inf))
            if last not in self.merges:
                return None
            i = next(i for i, pair in enumerate(zip(parts, parts[1:])) if pair == last)
            parts[i:i + 2] = ["".join(last)]
        return last

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """How the token's left (0) or right (-1) edge grew: every piece that
        stood there, with the rank of the merge that replaced it."""
        if (token, side) not in self.edges:
            halves, grown = self.halves[token], []
            if halves:
                *grown, (half, _) = self.edge(halves[side], side)
                grown.append((half, self.merges[halves]))
            self.edges[token, side] = [*grown, (token, np.inf)]
        return self.edges[token, side]

    def compatible(self, a: str, b: str) -> bool:
        """Whether text spelt a + b is encoded as exactly these two tokens.

        It isn't if two pieces that met at the border could merge before
        either was replaced.  Of equal merges the leftmost comes first.
        """
        return not any(
            self.merges.get((left, right), np.inf) < min(left_end, right_end + 0.5)
            for left, left_end in self.edge(a, -1) for right, right_end in self.edge(b, 0))

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-token, written in byte letters and ``END``.

        Every prefix has one encoding, so its last token is unique: of the
        vocabulary matches that end there, the one that is compatible with
        the last token of the prefix before it.
        """
        last: list[str | None] = [None] * (len(word) + 1)
        fits = self.fits
        for at, (size, token) in self.automaton.iter(word):
            at += 1
            if last[at] is None:
                if size == at:
                    last[at] = token
                elif before := last[at - size]:
                    fit = fits.get((before, token))
                    if fit is None:
                        fit = fits[before, token] = self.compatible(before, token)
                    if fit:
                        last[at] = token
        found, at = [], len(word)
        while at:
            found.append(self.ids[last[at]])
            at -= len(last[at])
        return found[::-1]

    def encode_run(self, run: bytes) -> bytes:
        """Packed ids of a run of bytes without white space."""
        ids, text = array("I"), run.decode(errors="replace")
        for part in self.splitter.split(text) if "<" in text else (text,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            if not part.isascii():  # letter by letter: a capital sigma doesn't depend on its place
                part = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            for word in self.pattern.findall(part.lower() if part.isascii() else part):
                ids.extend(self.encode_word(self.spell(word)))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def spell(self, word: str) -> str:
        """The word in byte letters, closed by ``END``."""
        if word.isascii() and word.isprintable():
            return word + END
        return "".join(map(self.letters.__getitem__, word.encode())) + END

    def __missing__(self, run: bytes) -> bytes:
        ids = self.older.get(run) or self.encode_run(run)
        if len(run) <= 64:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
                if len(self.fits) > 2 * self.limit:
                    self.fits.clear()
            self[run] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Packed ids of a whole text."""
        return b"".join(map(self.__getitem__, text.split()))

    def decode(self, ids: bytes) -> bytes:
        """The tokens' own spelling, joined by spaces, as such files without a
        decoder define it."""
        return b" ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Encoder:
    """The worker's own encoder, as its tables take a second to build."""
    return Encoder(tokenizer_file)


def token_ids(text: Column, tokenizer_file: str) -> Column:
    """Packed 32-bit ids of each text (null: none), for the given file's content."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        to = encoder(tokenizer_file)
        return pa.array([to.encode(t or b"") for t in texts.to_pylist()], pa.binary())

    return encode(text.cast("binary"))


def decoded(ids: Column, tokenizer_file: str) -> Column:
    """The text that packed ids stand for, as UTF-8 bytes (null ids: empty)."""
    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        to = encoder(tokenizer_file)
        return pa.array([to.decode(i or b"") for i in packed.to_pylist()], pa.binary())

    return decode(ids)


def tokenizer_content(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens and token_ids (packed) of every row of ``docs``."""
    return docs.select("doc_id", token_ids(F.col("text"), tokenizer_file).alias("token_ids")).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


def round_trip(text: Column, tokenizer_file: str) -> Column:
    """Packed ids of each text (null: none) and the text they stand for, as a
    struct of ``ids`` and ``decoded``; encodes once for both."""
    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        to = encoder(tokenizer_file)
        ids = [to.encode(t or b"") for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(map(to.decode, ids), pa.binary())], ["ids", "decoded"])

    return there_and_back(text.cast("binary"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    found = round_trip(F.col("text"), tokenizer_content("word_bpe_49k.json"))
    return read(spark, source_dir, "documents").select("doc_id", found.alias("of")).select(
        "doc_id", (F.octet_length("of.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("of.ids", 256).alias("ids_sha256"), F.sha2("of.decoded", 256).alias("decoded_sha256"))
