"""Streaming click sequences, hourly click counts, open carts and request intents.

Repeated deliveries are told by keyed streaming state, which Spark stores with
the query's checkpoint: no batch reads what earlier ones wrote.  State grows
with the number of keys, so sessions on a cluster should keep it in RocksDB, as
:func:`shopsight.session.configure` sets.  Each micro-batch writes its rows
with a commit marker named by the batch id.  A batch replayed after a stop
finds its marker and is skipped, so every row is stored exactly once whatever
the point of the stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import embeddings, routing
from shopsight.sources.schemas import CLICK_LOG_SCHEMA, SHOPPER_REQUESTS_SCHEMA
from shopsight.sources.sinks import (
    append_run,
    committed_runs,
    is_committed,
    latest_meta,
    read_latest,
    read_runs,
    write_version,
)


def _stream(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    """Stream the Parquet table at ``path``: a folder of files (new files
    are picked up as they land), or a single file, streamed from its
    folder through a file-name filter."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())


def first_copies(stream: DataFrame, key: str, order: str) -> DataFrame:
    """Each ``key`` of the stream once, in the batch that first holds it, with
    the row of smallest ``order`` there (ties by the whole row).

    Run it in update mode, which gives every key that a batch touches.  The
    time of a batch is one constant, so a key is new if its first and its last
    batch have the same.
    """
    rest = [c for c in stream.columns if c != order]
    seen = stream.withColumn("_batch", F.current_timestamp()).groupBy(key).agg(
        F.min(F.struct(order, *rest)).alias("_first"),
        F.min("_batch").alias("_since"), F.max("_batch").alias("_latest"))
    return seen.where("_since = _latest").select(*[F.col(f"_first.{c}") for c in stream.columns])


def store_batches(stream: DataFrame, checkpoint: str, table_dir: str,
                  tables: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Run the stream over all input available now, in update mode.

    Every batch appends one run to each table below ``table_dir``: what its
    function makes of the batch's rows.  All are committed together.
    """
    dirs = {name: f"{table_dir}/{name}" for name in tables}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if is_committed(batch.sparkSession, table_dir, batch_id):
            return
        batch.persist()  # several tables are made of it, but state is updated once
        if not batch.isEmpty():
            append_run({name: make(batch) for name, make in tables.items()}, dirs, table_dir,
                       batch_id, {"batch": batch_id})
        batch.unpersist()

    query = (
        stream.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


CLICK_COLUMNS = "event_id bigint, user_id bigint, product_id bigint, event_type string, " \
                "ts timestamp, arrived_at timestamp"


def ingest_clicks(spark: SparkSession, source: str, out_dir: str,
                  files_per_batch: int | None = None) -> None:
    """Store every click event once, and per batch the hourly counts of its
    newly seen events with a product, in one commit."""
    table_dir = f"{out_dir}/clicks"

    def counts(new: DataFrame) -> DataFrame:
        # Whole hours of epoch seconds are UTC hours whatever the session
        # time zone.
        hour = F.timestamp_seconds(F.floor(F.unix_micros("ts") / 3_600_000_000) * 3600)
        return new.filter(F.col("product_id").isNotNull()).groupBy(
            "product_id", "event_type", hour.alias("window_start")
        ).agg(F.count(F.lit(1)).alias("events"))

    stream = _stream(spark, source, CLICK_LOG_SCHEMA, files_per_batch)
    store_batches(first_copies(stream, "event_id", "arrived_at"), f"{out_dir}/_checkpoint",
                  table_dir, {"rows": lambda new: new, "counts": counts})


def click_stream_sequences(spark: SparkSession, source: str, out_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Consume the click stream and publish the updated sequence table.

    Only customers with events in batches committed since the last
    published version are rebuilt, from all their stored events, with the
    batch operator; everyone else keeps their published row.  Returns the
    current table.
    """
    ingest_clicks(spark, source, out_dir, files_per_batch)
    clicks_dir = f"{out_dir}/clicks"
    table = f"{out_dir}/sequences"
    runs = committed_runs(spark, clicks_dir)
    meta = latest_meta(spark, table)
    through = -1 if meta is None else meta["through_run"]
    newest = max(runs, default=-1)
    if meta is not None and newest <= through:
        return read_latest(spark, table)
    events = read_runs(spark, f"{clicks_dir}/rows", clicks_dir, CLICK_COLUMNS)
    if meta is None:
        current = embeddings.click_sequences(embeddings.distinct_events(events))
    else:
        fresh_paths = [f"{clicks_dir}/rows/run={r}/attempt={runs[r]['attempt']}"
                       for r in sorted(runs) if r > through]
        touched = spark.read.schema(CLICK_COLUMNS).parquet(*fresh_paths).select(
            "user_id").distinct()
        rebuilt = embeddings.click_sequences(
            embeddings.distinct_events(events.join(touched, "user_id", "left_semi")))
        kept = read_latest(spark, table).join(touched, "user_id", "left_anti")
        current = kept.unionByName(rebuilt)
    write_version(current, table, meta={"through_run": newest})
    return read_latest(spark, table)


def click_stream_product_counts(spark: SparkSession, source: str, out_dir: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Consume the click stream; return events per product, event type and
    UTC hour.  Each batch stores the counts of its first-seen events, so a
    late click adds to its own hour whenever it arrives; the current count
    of a window is the sum over batches."""
    ingest_clicks(spark, source, out_dir, files_per_batch)
    deltas = read_runs(spark, f"{out_dir}/clicks/counts", f"{out_dir}/clicks",
                       "product_id bigint, event_type string, window_start timestamp, "
                       "events bigint")
    return deltas.groupBy("product_id", "event_type", "window_start").agg(
        F.sum("events").alias("events")
    )


def request_stream_intents(spark: SparkSession, source: str, out_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Classify requests as they arrive; return the intent table."""
    table_dir = f"{out_dir}/requests"

    def intents(new: DataFrame) -> DataFrame:
        return new.select("request_id", "user_id",
                          routing.intent_of(F.col("text")).alias("intent"))

    stream = _stream(spark, source, SHOPPER_REQUESTS_SCHEMA, files_per_batch)
    store_batches(first_copies(stream, "request_id", "sent_at"), f"{out_dir}/_checkpoint",
                  table_dir, {"intents": intents})
    return read_runs(spark, f"{table_dir}/intents", table_dir,
                     "request_id bigint, user_id bigint, intent string")


CART_COLUMNS = "user_id bigint, product_id bigint, added_at timestamp, bought_at timestamp"


def open_carts(spark: SparkSession, source: str, out_dir: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Consume the click stream and publish what lies in each customer's cart.

    State holds the latest addition and purchase of every customer and product,
    so neither copies nor the order of arrival matter.  A product bought at or
    after its latest addition leaves the cart.  Only entries that batches since
    the last published version touched are replaced.
    """
    changes, table = f"{out_dir}/changes", f"{out_dir}/carts"

    def latest(event_type: str) -> Column:
        return F.max(F.when(F.col("event_type") == event_type, F.col("ts")))

    clicks = _stream(spark, source, CLICK_LOG_SCHEMA, files_per_batch).where(
        "product_id is not null and event_type in ('add_to_cart', 'purchase')")
    store_batches(clicks.groupBy("user_id", "product_id").agg(
        latest("add_to_cart").alias("added_at"), latest("purchase").alias("bought_at")),
        f"{out_dir}/_checkpoint", changes, {"entries": lambda touched: touched})
    meta = latest_meta(spark, table)
    through = -1 if meta is None else meta["through_run"]
    newest = max(committed_runs(spark, changes), default=-1)
    if meta is None or newest > through:
        keys = ["user_id", "product_id"]
        touched = read_runs(spark, f"{changes}/entries", changes, CART_COLUMNS,
                            lambda record: record["run"] > through).groupBy(*keys).agg(
            F.max("added_at").alias("added_at"), F.max("bought_at").alias("bought_at"))
        current = touched.where("added_at is not null and (bought_at is null or bought_at < added_at)"
                                ).drop("bought_at")
        if meta is not None:
            current = current.unionByName(read_latest(spark, table).join(touched, keys, "left_anti"))
        write_version(current, table, meta={"through_run": newest})
    return read_latest(spark, table)


OPEN_CARTS_SQL = """
SELECT user_id, product_id, max(ts) FILTER (event_type = 'add_to_cart') AS added_at
FROM click_log WHERE product_id IS NOT NULL
GROUP BY user_id, product_id
HAVING max(ts) FILTER (event_type = 'add_to_cart')
       > coalesce(max(ts) FILTER (event_type = 'purchase'), TIMESTAMP '0001-01-01')"""

# Reference SQL (DuckDB) for the final window counts.
CLICK_STREAM_PRODUCT_COUNTS_SQL = """
SELECT product_id, event_type, date_trunc('hour', timezone('UTC', ts)) AS window_start,
       CAST(count(*) AS BIGINT) AS events
FROM (SELECT DISTINCT ON (event_id) * FROM click_log ORDER BY event_id, arrived_at)
WHERE product_id IS NOT NULL
GROUP BY 1, 2, 3"""
