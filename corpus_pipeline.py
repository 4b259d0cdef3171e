"""From raw documents to token ids: the stages of the text corpus, in order.

Every stage takes (spark, docs, source_dir), works on all that the stage
before it kept, and returns a DataFrame; :func:`run` stores it before the next
stage reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.bpe import encode_documents, tokenizer_content
from shopsight.llm.corpus import read, stored
from shopsight.llm.decontamination import drop_leaks
from shopsight.llm.lines import drop_common_lines
from shopsight.llm.near_duplicates import keep_one_of_each
from shopsight.llm.quality import fit_quality, keep_good


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that rules and model judge good."""
    return keep_good(docs, fit_quality(docs, read(spark, source_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take lines that many documents share out of the texts."""
    shorter = drop_common_lines(docs)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark questions."""
    return drop_leaks(docs, read(spark, source_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode what is left: doc_id, n_tokens and token_ids."""
    return encode_documents(docs, tokenizer_content("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("token ids", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``source_dir``."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
