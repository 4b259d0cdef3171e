"""Table writers that never delete data.

Published tables are versioned folders: ``<table>/version=<n>``, each
made current by a marker file ``<table>/_versions/<n>`` created after the
folder is complete.  The current version is the highest marked one, so a
reader always sees a whole version, a crash mid-write leaves the previous
one current, and no earlier file is ever removed or overwritten.

Append-only tables (incremental loads, stream outputs) are folders of runs,
``<table>/run=<n>/attempt=<id>``; a run counts once its commit marker
``<table>/_commits/<n>`` exists and names the attempt.  An attempt cut off
before its marker is simply never read, and the rerun writes a fresh
attempt beside it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create the new file ``path`` holding ``text``, all at once.

    The text goes to a private temporary name first and is then renamed,
    so readers never see a half-written marker.  An existing ``path`` is
    an error: markers are created once and never replaced.
    """
    fs, jpath = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(jpath) or not fs.rename(tmp, jpath):
        raise FileExistsError(f"marker {path} already exists")


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def _list(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet",
                  meta: dict | None = None) -> str:
    """Publish ``df`` as the new current version of the table at ``table_dir``.

    ``meta`` is stored with the version's marker (for example how far into
    an input log the version reaches).  Returns the folder of the version.
    """
    spark = df.sparkSession
    used = [int(n) for n in _list(spark, table_dir + "/_versions") if n.isdigit()]
    used += [int(n.split("=", 1)[1]) for n in _list(spark, table_dir) if n.startswith("version=")]
    version = max(used, default=-1) + 1
    folder = f"{table_dir}/version={version}"
    df.write.format(fmt).mode("errorifexists").save(folder)
    _write_text(spark, f"{table_dir}/_versions/{version}",
                json.dumps(dict(meta or {}, format=fmt)))
    return folder


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header row that ``read_csv`` gives back unchanged."""
    (df.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def latest_meta(spark: SparkSession, table_dir: str) -> dict | None:
    """Marker data of the current version, or None before the first one."""
    marked = [int(n) for n in _list(spark, table_dir + "/_versions") if n.isdigit()]
    if not marked:
        return None
    return json.loads(_read_text(spark, f"{table_dir}/_versions/{max(marked)}"))


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current version of a table written by :func:`write_version`."""
    marked = [int(n) for n in _list(spark, table_dir + "/_versions") if n.isdigit()]
    if not marked:
        raise FileNotFoundError(f"no published version under {table_dir}")
    version = max(marked)
    meta = json.loads(_read_text(spark, f"{table_dir}/_versions/{version}"))
    return spark.read.format(meta["format"]).load(f"{table_dir}/version={version}")


def committed_runs(spark: SparkSession, table_dir: str) -> dict[int, dict]:
    """Commit records of an append-only table, by run number."""
    runs = {}
    for name in _list(spark, f"{table_dir}/_commits"):
        if name.isdigit():
            runs[int(name)] = json.loads(_read_text(spark, f"{table_dir}/_commits/{name}"))
    return runs


def is_committed(spark: SparkSession, table_dir: str, run: int) -> bool:
    """Whether this run of an append-only table has been committed."""
    fs, marker = _fs(spark, f"{table_dir}/_commits/{run}")
    return fs.exists(marker)


def append_run(tables: dict[str, DataFrame], table_dirs: dict[str, str], commit_dir: str,
               run: int, progress: dict) -> None:
    """Write one run of several append-only tables and commit them together.

    Each DataFrame goes to a fresh attempt folder of its table; only then is
    the single commit record ``<commit_dir>/_commits/<run>`` created, naming
    the attempt and carrying ``progress``.  Rows and progress therefore
    become visible at the same instant or not at all.
    """
    attempt = uuid.uuid4().hex
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{table_dirs[name]}/run={run}/attempt={attempt}")
    spark = next(iter(tables.values())).sparkSession
    record = dict(progress, attempt=attempt, run=run)
    _write_text(spark, f"{commit_dir}/_commits/{run}", json.dumps(record))


def read_runs(spark: SparkSession, table_dir: str, commit_dir: str, schema,
              keep=None) -> DataFrame:
    """Union of the committed attempts of an append-only table.

    ``keep``, given a run's commit record, may skip runs (for example runs
    outside a time range recorded at commit), so readers of a long log
    open only the runs they need.
    """
    paths = [
        f"{table_dir}/run={run}/attempt={rec['attempt']}"
        for run, rec in sorted(committed_runs(spark, commit_dir).items())
        if keep is None or keep(rec)
    ]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
