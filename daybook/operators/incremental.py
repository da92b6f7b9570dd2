"""Incremental loads: per-entity key marks and daily tables.

Plain Parquet cannot commit data and a cursor together, so both loads are
written to survive a stop at any point:

* Key-mark loads write each batch to a folder named by its load version in
  overwrite mode, then append the ledger. A replay after a stop recomputes
  the same version and rewrites that folder.
* Daily tables keep each load in a folder of its own, named by its number and by
  what wrote it, so that batch jobs and streams may share a table. Readers see
  only loads whose files are all in place and pick the rows that count, so a load
  never rewrites or deletes what is stored. ``merge_loads`` shortens what they read.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from daybook.functions import utc_date


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _has_data(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder was committed; what a stopped write leaves starts with ``_`` or ``.``."""
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    names = [x.getPath().getName() for x in p.getFileSystem(conf).listStatus(p)]
    return any(not name.startswith(("_", ".")) for name in names)


# Key marks --------------------------------------------------------------------

def current_marks(spark: SparkSession, ledger: str, entity: str) -> DataFrame | None:
    """Highest loaded key per entity, or None when nothing was loaded yet."""
    if not _has_data(spark, ledger):
        return None
    return spark.read.parquet(ledger).groupBy(entity).agg(F.max("last_row").alias("_mark"))


def next_version(spark: SparkSession, ledger: str) -> int:
    """The load version a new batch gets: one above the last committed one."""
    if not _has_data(spark, ledger):
        return 0
    row = spark.read.parquet(ledger).agg(F.max("load_version")).first()
    return 0 if row[0] is None else int(row[0]) + 1


def rows_above_marks(source: DataFrame, marks: DataFrame | None, entity: str, key: str) -> DataFrame:
    """Source rows whose key is strictly above their entity's mark; an entity
    without a mark loads all its rows. Copies of one (entity, key) land once.

    The marks table has one row per entity; an entity holding a large share
    of the source rows joins its mark map-side (see ``skew_split_join``).
    """
    from daybook.operators.skew import skew_split_join
    rows = source
    if marks is not None:
        rows = (skew_split_join(source, marks, [entity], "left", detect_on=source.select(entity))
                .filter(F.col("_mark").isNull() | (F.col(key) > F.col("_mark")))
                .drop("_mark"))
    return rows.dropDuplicates([entity, key])


def load_above_marks(spark: SparkSession, source: DataFrame, target: str, ledger: str,
                     entity: str, key: str, as_of=None) -> dict:
    """Append rows above the stored marks to ``target``, then the ledger rows.

    Returns ``{'version': v, 'rows': n}``. The ledger row of each loaded
    entity holds the largest key and the number of keys in the written batch,
    read back from what was written rather than from the live source.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    version = next_version(spark, ledger)
    batch = rows_above_marks(source, current_marks(spark, ledger, entity), entity, key)
    folder = f"{target.rstrip('/')}/load_version={version}"
    batch.write.mode("overwrite").parquet(folder)
    ledger_rows = cursor_ledger(spark.read.parquet(folder), entity, key, as_of, version)
    ledger_rows.write.mode("append").parquet(ledger)
    total = spark.read.parquet(ledger).filter(F.col("load_version") == version) \
        .agg(F.sum("rows_loaded")).first()[0]
    return {"version": version, "rows": int(total or 0)}


FILE_STATE = ["path", "modificationTime", "length"]


def load_new_files(spark: SparkSession, source: str, target: str, ledger: str, entity: str, key: str,
                   prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows, as_of=None) -> dict:
    """:func:`load_above_marks` from the Parquet files of ``source`` that no earlier load has read.

    The files read are listed in ``<ledger>_files`` after their rows are stored, with time and
    size, so a file that changed is read again. Listing opens no file. A stop in between
    only means that files are read once more, and the marks leave out their rows.
    Adds ``files``, the number of files read, to the result.
    """
    seen = f"{ledger.rstrip('/')}_files"
    files = spark.read.format("binaryFile").load(source).select(*FILE_STATE)
    if _has_data(spark, seen):
        files = files.join(spark.read.parquet(seen), FILE_STATE, "left_anti")
    found = files.collect()
    if not found:
        return {"version": None, "rows": 0, "files": 0}
    rows = prepare(spark.read.parquet(*[x["path"] for x in found]))
    loaded = load_above_marks(spark, rows, target, ledger, entity, key, as_of)
    spark.createDataFrame(found, files.schema).coalesce(1).write.mode("append").parquet(seen)
    return {**loaded, "files": len(found)}


def cursor_ledger(written: DataFrame, entity: str, key: str, as_of, version: int) -> DataFrame:
    """Ledger rows for a written batch: per entity the highest key and the
    number of rows, stamped with the load time and version."""
    return (written.groupBy(entity)
            .agg(F.max(key).alias("last_row"), F.count(F.lit(1)).alias("rows_loaded"))
            .withColumn("loaded_at", F.lit(as_of).cast("timestamp"))
            .withColumn("load_version", F.lit(version)))


def read_loaded(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """The loaded rows, without the load-version folder column."""
    return spark.read.parquet(target).select(*columns)


# Daily tables -------------------------------------------------------------------

MONTH_PARTITION = "month_partition"


def period_partition(date_col: str, grain: str) -> "F.Column":
    """The partition value of a row: its month (default) or its day."""
    if grain == "month":
        return F.trunc(date_col, "month")
    if grain == "day":
        return F.col(date_col)
    raise ValueError(f"unknown partition grain {grain}")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (later fetch wins,
    ties to the larger id). ``max_by`` keeps it a partial-then-final aggregate."""
    rest = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*rest), F.struct(*order)).alias("_r")
    return df.groupBy(*keys).agg(picked).select(*keys, "_r.*")


def lookback_ranges(stored: DataFrame, entity: str, date_col: str, days: int, as_of) -> DataFrame:
    """Next range to load per entity: latest stored date minus ``days`` up to ``as_of``."""
    end = F.lit(dt.date.fromisoformat(str(as_of)[:10]))
    return (stored.groupBy(entity).agg(F.max(date_col).alias("_last"))
            .select(entity, F.date_sub("_last", days).alias("start_date"), end.alias("end_date"))
            .withColumn("valid", F.col("start_date") <= F.col("end_date")))


MERGED = "merged"


def committed_loads(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Number and writer of each finished load in order.

    Spark puts ``_SUCCESS`` into a folder once all its files are in place.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/load=*/writer=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    folders = [x.getPath().getParent() for x in found or []]
    return sorted((int(x.getParent().getName().split("=")[1]), x.getName().split("=")[1]) for x in folders)


def _load_folder(number: int, writer: str) -> str:
    return f"load={number}/writer={writer}"


def _merged_folders(table: str, number: int) -> str:
    """Where a merged load keeps the names of the loads it stands for."""
    return f"{table.rstrip('/')}/merged_loads/load={number}"


def next_load(spark: SparkSession, table: str) -> int:
    done = committed_loads(spark, table)
    return done[-1][0] + 1 if done else 0


def write_load(rows: DataFrame, table: str, number: int, date_col: str = "date", grain: str = "month",
               writer: str = "batch") -> int:
    """Write one load of a daily table and return its row count; the same number and writer again replace that load.

    The rebalance gives each period folder few files, however many tasks there are.
    """
    rows = rows.withColumn(MONTH_PARTITION, period_partition(date_col, grain)).hint("rebalance", MONTH_PARTITION)
    observed, obs = _count_rows(rows)
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(MONTH_PARTITION).parquet(f"{table.rstrip('/')}/{_load_folder(number, writer)}"))
    return obs.get["rows"]


def write_batch_once(rows: DataFrame, table: str, stream: str, batch_id: int, date_col: str = "date",
                     grain: str = "month") -> int:
    """Write a stream's batch as the next load of a daily table, unless that batch of the stream is stored already.

    ``stream`` tells this stream's batches from those of all others (see ``stream_name``).
    """
    spark, writer = rows.sparkSession, f"{stream}.{batch_id}"
    if any(x == writer for _, x in committed_loads(spark, table)):
        return 0
    return write_load(rows, table, next_load(spark, table), date_col, grain, writer)


def read_loads(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the finished loads with their ``load`` number; merged loads stand for those they were made of."""
    done = committed_loads(spark, table)
    if not done:
        raise ValueError(f"no finished load in {table}")
    merged = [_merged_folders(table, number) for number, writer in done if writer == MERGED]
    gone = {x["folder"] for x in spark.read.parquet(*merged).collect()} if merged else set()
    folders = [f"{table.rstrip('/')}/{x}" for x in (_load_folder(*load) for load in done) if x not in gone]
    return spark.read.option("basePath", table).parquet(*folders).drop("writer", MONTH_PARTITION)


def merge_loads(spark: SparkSession, table: str, rows: DataFrame, date_col: str = "date", grain: str = "month") -> int:
    """Store ``rows``, the table as its reader returned it, in place of the loads that they were read from.

    Run it on a schedule, for example daily. Loads that finish meanwhile are not touched. Earlier
    folders stay, as queries may still read them.
    """
    folders = sorted({x for file in rows.inputFiles() for x in re.findall(r"/(load=\d+/writer=[^/]+)/", file)})
    if not folders:
        raise ValueError("the rows to merge were not read from a daily table")
    number = next_load(spark, table)
    names = spark.createDataFrame([(x,) for x in folders], "folder string").coalesce(1)
    names.write.mode("overwrite").parquet(_merged_folders(table, number))
    return write_load(rows, table, number, date_col, grain, MERGED)


def load_daily(spark: SparkSession, batch: DataFrame, target: str, keys: Sequence[str],
               order: Sequence[str], entity: str, date_col: str = "date", mode: str = "replace",
               lookback_days: int | None = None, as_of=None, grain: str = "month",
               stream: tuple[str, int] | None = None) -> int:
    """Add a batch of daily rows to a table and return how many were written.

    ``replace`` (default) stores, per key, the row of the latest fetch; read with
    the same keys and order, a re-fetched day revises the stored value and other
    entities' rows on that date stay. ``append`` stores every fetched row.
    With ``lookback_days`` and ``as_of`` the next range of every entity in the
    batch is checked first, and a range starting after its end is rejected.
    ``stream`` names the stream and its batch that the rows come from; a batch is stored once.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown mode {mode}")
    done = committed_loads(spark, target)
    if done and lookback_days is not None and as_of is not None:
        ranges = lookback_ranges(read_daily(spark, target), entity, date_col, lookback_days, as_of)
        bad = ranges.filter(~F.col("valid")).join(batch.select(entity).distinct(), entity, "left_semi")
        if bad.limit(1).count():
            raise ValueError("load range starts after its end for some entities")
    rows = latest_per_key(batch, keys, order) if mode == "replace" else batch
    if stream:
        return write_batch_once(rows, target, *stream, date_col, grain)
    return write_load(rows, target, next_load(spark, target), date_col, grain, f"batch-{uuid.uuid4().hex}")


def rows_in_range(rows: DataFrame, stored: DataFrame | None, by: Sequence[str], order: Sequence[str], lookback: Column,
                  date_col: str = "date", fetched_col: str = "fetched_at") -> DataFrame:
    """The days that scheduled runs load of what they fetched, given the latest date that was stored before each.

    Rows with equal ``order`` are one run of their entity ``by``. A run loads from the latest stored
    date minus ``lookback`` days to the UTC date of its fetch, or everything up to then if
    nothing is stored; a range that starts after its end loads nothing. ``stored`` holds each
    entity's latest date (``date_col``) before the first run.

    A run never lowers the latest date, and what its range leaves out lies before that date. So
    the latest date before a run is the running maximum of the days up to each earlier fetch,
    and all runs of an account are judged at once.
    """
    end = utc_date(fetched_col)
    runs = rows.groupBy(*by, *order).agg(F.max(F.when(F.col(date_col) <= end, F.col(date_col))).alias("_last"))
    earlier = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max("_last").over(earlier)
    if stored is not None:
        runs = runs.join(stored.select(*by, F.col(date_col).alias("_stored")), list(by), "left")
        latest = F.greatest(latest, "_stored")
    runs = runs.select(*by, *order, latest.alias("_latest"))
    start = F.date_sub("_latest", lookback)
    inside = (F.col(date_col) <= end) & (F.col("_latest").isNull() | (F.col(date_col) >= start))
    return rows.join(runs, [*by, *order]).where(inside).select(*rows.columns)


def load_ranges(spark: SparkSession, rows: DataFrame, target: str, by: Sequence[str], order: Sequence[str], lookback: Column,
                date_col: str = "date") -> int:
    """Add to a daily table what scheduled runs have to load (see :func:`rows_in_range`); read it by the same keys and order."""
    keys, stored = [*by, date_col], None
    if committed_loads(spark, target):
        stored = read_daily(spark, target, keys, order).groupBy(*by).agg(F.max(date_col).alias(date_col))
    return load_daily(spark, rows_in_range(rows, stored, by, order, lookback, date_col), target, keys, order, by[0])


def read_daily(spark: SparkSession, target: str, keys: Sequence[str] = (), order: Sequence[str] = ()) -> DataFrame:
    """The daily table: per key the row of the latest fetch, or without keys every stored row."""
    rows = read_loads(spark, target).drop("load")
    return latest_per_key(rows, keys, order) if keys else rows


def read_latest_days(spark: SparkSession, target: str, date_col: str = "date") -> DataFrame:
    """A daily table whose loads replace whole days: each date's rows from the last load that has the date."""
    rows = read_loads(spark, target)
    last = rows.groupBy(F.col(date_col).alias("_date")).agg(F.max("load").alias("_load"))
    return rows.join(last, rows[date_col].eqNullSafe(last["_date"]) & (rows["load"] == last["_load"]), "left_semi").drop("load")


def _count_rows(df: DataFrame):
    from pyspark.sql import Observation
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
