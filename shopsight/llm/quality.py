"""Quality rules: fixed rules, then boosted trees over document statistics."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm import trees
from shopsight.llm.corpus import SPACES, read

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Model features and the direction in which each may move the score (0: either).
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1,
            "capitals": -1, "digits": 0, "exclamations": -1, "full_stops": 0, "distinct_words": 0}
RESULT = ("struct<" + ", ".join(f"{name}: bigint" for name in COUNTS)
          + ", base_failed: boolean, kept: boolean, score: double>")

_SPACE, _SYMBOL = list(SPACES.encode()), list(SYMBOLS)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    found = list(zip(words, words[1:], words[2:]))
    if len(set(found)) == len(found):
        return 0
    counts, covered, reach = Counter(found), 0, 0
    for i, window in enumerate(found):
        if counts[window] > 1:
            covered += i + 3 - max(reach, i)
            reach = i + 3
    return covered


def statistics(text: bytes) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The counts named in ``COUNTS`` and the features named in ``FEATURES``."""
    of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    chars = len(text) - int(of[0x80:0xC0].sum() + of[_SPACE].sum())  # without continuation bytes
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = (len(words), chars, int(of[_SYMBOL].sum()), len(lines) - len(set(lines)),
              repeated_words(words))
    n, c = max(1, len(words)), max(1, chars)
    return counts, (np.log1p(len(words)), chars / n, counts[2] / c, counts[3] / max(1, len(lines)),
                    counts[4] / n, of[65:91].sum() / c, of[48:58].sum() / c, of[33] / n,
                    of[46] / n, len(set(words)) / n)


def _all(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = [statistics(text or b"") for text in texts.to_pylist()]
    return (np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS)),
            np.array([f for _, f in found], float).reshape(-1, len(FEATURES)))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> trees.Forest:
    """Learn ``labels.quality`` (1 good, 0 bad) from the statistics of labelled texts.

    Trains on at most ``max_rows`` labelled documents, those first by a hash
    of their id.  Null labels are left out; without any, every text scores
    as good.
    """
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(_all(texts)[1].tolist(), pa.list_(pa.float64()))

    chosen = (labels.where("quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))
    table = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
             .join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "quality", features("text").alias("x"))
             .toPandas().sort_values(["doc_id", "quality"]))
    x = np.array(table.x.tolist(), float).reshape(-1, len(FEATURES))
    return trees.fit(x, table.quality.to_numpy(float), np.array(list(FEATURES.values())))


def judge(text: Column, model: trees.Forest, threshold: float = 0.5, min_words: int = 50,
          max_repeat_percent: int = 50) -> Column:
    """Counts and verdict of each text, as a struct of the fields in ``RESULT``.

    ``base_failed``: fewer than ``min_words`` words, or a larger percentage of
    repeated words than allowed.  ``kept``: passes these rules, and the model
    scores it at least ``threshold``.  A null text has no words, so it fails.
    """
    @F.arrow_udf(RESULT)
    def verdict(texts: pa.Array) -> pa.Array:
        counts, x = _all(texts)
        failed = (counts[:, 0] < min_words) | (
            100 * counts[:, 4] > max_repeat_percent * counts[:, 0])
        score = model.score(x)
        columns = [*counts.T, failed, ~failed & (score >= threshold), score]
        return pa.StructArray.from_arrays(
            [pa.array(c) for c in columns], [*COUNTS, "base_failed", "kept", "score"])

    return verdict(text.cast("binary"))


def keep_good(docs: DataFrame, model: trees.Forest) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is judged worth keeping."""
    return docs.where(judge(F.col("text"), model).getField("kept"))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's counts, rule result and verdict."""
    docs = read(spark, source_dir, "documents")
    model = fit_quality(docs, read(spark, source_dir, "labels"))
    return docs.select("doc_id", judge(F.col("text"), model).alias("of")).select("doc_id", "of.*")
