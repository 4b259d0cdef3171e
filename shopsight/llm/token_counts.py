"""Token counts of documents without producing token ids."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopsight.llm.bpe import byte_letters, tokenizer_content
from shopsight.llm.corpus import read, stored, texts
from shopsight.llm.frequencies import (
    count_pieces,
    most_frequent,
    spread_pieces,
    sum_values,
    value_table,
)

# How byte-level vocabularies cut a text into pre-tokens, which tokens never cross.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=2)
def cutter(special: tuple[str, ...]) -> Callable[[bytes], list[str]]:
    """A function that cuts a text into pre-tokens; special strings stand alone."""
    pieces = regex.compile(PRE_TOKEN).findall
    if not special:
        return lambda text: pieces(text.decode(errors="replace"))
    border = re.compile("(" + "|".join(map(re.escape, special)) + ")")

    def cut(text: bytes) -> list[str]:
        parts = border.split(text.decode(errors="replace"))
        found = pieces(parts[0])
        for mark, part in zip(parts[1::2], parts[2::2]):
            found += [mark, *pieces(part)]
        return found

    return cut


@lru_cache(maxsize=2)
def loaded(tokenizer_file: str) -> Tokenizer:
    """The tokenizer of a file's content, built once per worker."""
    return Tokenizer.from_str(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, sample_docs: int = 10_000) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row of ``docs`` (null text: empty).

    Every distinct pre-token of the corpus is tokenized once.  Strings of
    special tokens inside a text count as that token.  The pre-tokens that are
    frequent in ``sample_docs`` documents are kept at hand in every task; that
    choice affects the running time only.
    """
    special = {t.content: i for i, t in loaded(tokenizer_file).get_added_tokens_decoder().items()}
    letters = byte_letters()

    def split(text: bytes) -> list[str]:
        return cutter(tuple(special))(text)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = loaded(tokenizer_file).model
        for batch in batches:
            pieces = batch.column(0).to_pylist()
            found = [1.0 if piece.decode() in special else
                     float(len(model.tokenize("".join([letters[b] for b in piece]))))
                     for piece in pieces]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.float64())],
                                  names=["piece", "value"])

    def tokenized(pieces: DataFrame) -> DataFrame:
        return pieces.select("piece").mapInArrow(lengths, "piece binary, value double")

    corpus = texts(docs)
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample_docs)
    sample = corpus.join(F.broadcast(chosen), "doc_id", "left_semi")
    head = {piece.decode(): value for piece, value in value_table(
        tokenized(most_frequent(count_pieces(sample, split)))).items()}
    spread = stored(spread_pieces(corpus, split, head), "pre-tokens")
    vocabulary = tokenized(spread.where("times is not null").select("piece").distinct())
    return sum_values(spread, vocabulary).select(
        "doc_id", "n_bytes", F.col("total").cast("long").alias("n_tokens"))


def token_count_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    counts = count_tokens(read(spark, source_dir, "documents"), tokenizer_content("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
