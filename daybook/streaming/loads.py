"""Streaming loads over file sources.

Progress lives in the checkpoint; each micro-batch is written with
``foreachBatch`` in a way that a replay of the same batch (after a stop
between the write and the commit) adds nothing:

* the event copy writes each batch to its own folder in overwrite mode and
  skips keys already stored by other batches;
* the daily refreshes and the play counter store each batch as a load of a
  daily table. Its reader takes the latest fetch of a day, or sums the totals.

A batch is known by its number and its stream's name, so several streams and batch
jobs may write to one table, and a new checkpoint starts a new stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions import utc_date
from daybook.operators.incremental import _has_data, load_daily, read_loads, write_batch_once
from daybook.operators.skew import skew_split_join


def file_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files that appear under ``path``, with the schema of
    the files already there (read from their footers)."""
    schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if not _is_dir(spark, path):
        # A single file: stream its folder's matching name (a one-file glob).
        folder, name = path.rstrip("/").rsplit("/", 1)
        path = f"{folder}/[{name[0]}]{name[1:]}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it began its checkpoint; restarts keep it."""
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


def _run(query_builder, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_append_events(stream: DataFrame, target: str, checkpoint: str,
                         keys=("device_id", "id"), available_now: bool = True,
                         ledger: str | None = None) -> StreamingQuery:
    """Copy each event into ``target`` once across restarts; copies of an event land once.

    A small ledger keeps the highest id written per device and batch. Rows
    above their device's mark are new without looking at the target; only
    rows at or below it (files landing out of order) are checked against the
    stored keys of their devices. A batch writes its own data and ledger
    folders in overwrite mode, so a replay rewrites them. The ledger
    defaults to a folder next to ``target`` named ``<target>_ledger``.
    """
    entity, key = keys
    ledger = ledger or f"{target.rstrip('/')}_ledger"

    def write_batch(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        stream = stream_name(spark, checkpoint)
        others = (F.col("stream") != stream) | (F.col("batch_id") != batch_id)
        rows = batch.dropDuplicates([entity, key])
        if _has_data(spark, ledger):
            marks = (spark.read.parquet(ledger).filter(others)
                     .groupBy(entity).agg(F.max("last_row").alias("_mark")))
            rows = skew_split_join(rows, marks, [entity], "left", detect_on=batch.select(entity))
            fresh = rows.filter(F.col("_mark").isNull() | (F.col(key) > F.col("_mark"))).drop("_mark")
            older = rows.filter(F.col(key) <= F.col("_mark")).drop("_mark")
            stored = (spark.read.parquet(target).filter(others)
                      .select(entity, key)
                      .join(older.select(entity).distinct(), entity, "left_semi"))
            rows = fresh.unionByName(older.join(stored, [entity, key], "left_anti"))
        folder = f"stream={stream}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{folder}")
        (spark.read.parquet(f"{target.rstrip('/')}/{folder}").groupBy(entity).agg(F.max(key).alias("last_row"))
         .write.mode("overwrite").parquet(f"{ledger}/{folder}"))

    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def stream_refresh_daily(stream: DataFrame, target: str, checkpoint: str, to_rows,
                         keys=("account", "date"), order=("fetched_at", "payload_id"),
                         entity: str = "account", available_now: bool = True) -> StreamingQuery:
    """Flatten each micro-batch of payloads with ``to_rows`` and add it to a daily
    table; read it with the same keys and order for the latest fetch of each day."""
    def write_batch(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        load_daily(spark, to_rows(batch), target, list(keys), list(order), entity=entity,
                   stream=(stream_name(spark, checkpoint), batch_id))

    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def read_totals(spark: SparkSession, target: str, keys=("user_id", "date"), measures=("plays", "ms")) -> DataFrame:
    """Totals per key over all batches stored in a daily table."""
    return read_loads(spark, target).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def stream_daily_plays(stream: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Plays and milliseconds per user and UTC day, kept without streaming state.

    Every micro-batch stores the totals of its own rows, which ``read_totals``
    adds up. Late rows thus update their own day, and no state grows with the
    number of (user, day) keys; read minutes as ms / 60000.
    """
    def write_batch(batch: DataFrame, batch_id: int):
        partial = (batch.groupBy("user_id", utc_date("ts").alias("date"))
                   .agg(F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms")))
        write_batch_once(partial, target, stream_name(batch.sparkSession, checkpoint), batch_id)

    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)
