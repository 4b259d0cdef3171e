"""Drop lines that many documents share, with DataFrame functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.corpus import SPACES, read


def line_hashes(text: Column, min_chars: int) -> Column:
    """128-bit fingerprint of every line's key, as text; null for keys that are too short.

    The key is the line without surrounding white space, A-Z in lower case.
    Text in ASCII takes the fast ``lower``; other letters must keep their case.
    Each step is a pass of its own, so that no step is evaluated twice.
    """
    bare = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)))
    keys = F.transform(bare, lambda line: F.when(
        F.octet_length(line) == F.length(line), F.lower(line),
    ).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase)))
    return F.transform(keys, lambda key: F.when(
        F.length(key) >= min_chars, F.concat(F.hex(F.xxhash64(key)), F.hex(F.xxhash64(F.lit(1), key)))))


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    Returns all rows and columns of ``docs`` with the remaining lines as
    ``text``, and ``n_lines`` (before) and ``n_dropped``; columns of those
    names are replaced.  A null or empty text is one empty line, which is
    never dropped.  Repeated rows count as documents of their own and are
    treated alike.
    """
    docs = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("body"))
    docs = docs.withColumn("own", F.xxhash64("body"))  # here, not once for every line below
    hashes = line_hashes(F.col("body"), min_chars)
    common = (docs.select(F.explode(F.array_distinct(hashes)).alias("line"))
              .where("line is not null").groupBy("line").count()
              .where(F.col("count") >= min_documents).select("line"))
    # Only fingerprints travel to the join; a document is known by its id and its text's hash,
    # so that rows with a repeated or null id keep to their own lines.
    found = (docs.select(F.col("doc.doc_id").alias("id"), F.col("own").alias("version"),
                         F.posexplode(hashes).alias("position", "line"))
             .where("line is not null").join(common, "line", "left_semi")
             .groupBy("id", "version").agg(F.collect_set("position").alias("dropped")))
    # The join stands between the split and its use, so that each line is then looked up by its place.
    joined = docs.select("doc", "own", F.split("body", "\n").alias("lines")).join(
        found, F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("own") == F.col("version")), "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    kept = F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.transform(places, lambda place: F.get("lines", place))), "\n")
    others = [c for c in docs.schema["doc"].dataType.names
              if c.lower() not in ("text", "n_lines", "n_dropped")]
    return joined.select(
        *(F.col("doc").getField(c).alias(c) for c in others), kept.alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def common_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many lines are boilerplate and a digest of what remains."""
    return drop_common_lines(read(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# A brute-force statement of the same report, for the tests.
COMMON_LINE_REPORT_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (key IN (FROM common)) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                       FILTER (key NOT IN (FROM common)), '')) AS kept_sha256
FROM keyed GROUP BY doc_id
"""
