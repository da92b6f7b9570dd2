"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybook.session import ensure_checkpoint_dir, run_folder

#: Tables up to this size may be sent to every executor.
BROADCAST_BYTES = 32 << 20
#: With this setting, queries delete what they shuffled as soon as they end.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def cleaned_up(spark: SparkSession) -> Iterator[None]:
    """Plans made meanwhile delete what they shuffled."""
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there; what it shuffled is deleted."""
    ensure_checkpoint_dir(df.sparkSession)
    with cleaned_up(df.sparkSession):
        return df.select("*").checkpoint()  # a plan of its own, as the setting is read when a plan is made


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Compute ``df`` once into a new shared folder, which is deleted as soon as the block ends."""
    spark = df.sparkSession
    folder = run_folder(spark, "scratch")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        with cleaned_up(spark):
            df.select("*").write.parquet(folder, compression="zstd")
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, whatever the language."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_key(text: Column) -> Column:
    """Tells texts apart that share a document id."""
    return F.xxhash64(text)


def broadcast_if_small(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a settled table for a broadcast join if its rows fit the limit; else Spark plans the join."""
    return F.broadcast(df) if df.count() * row_bytes <= limit else df
