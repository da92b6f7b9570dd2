"""File and database readers.

Every reader takes explicit paths and, where the format allows, a declared
schema: inference costs a scan and silently changes types between loads.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


def scan_parquet(spark: SparkSession, uri: str, columns: Sequence[str] | None = None,
                 limit: int | None = None) -> DataFrame:
    """Chosen columns of a Parquet dataset, optionally limited; only those
    columns are read and the limit stops the scan early."""
    df = spark.read.parquet(uri)
    if columns:
        df = df.select(*columns)
    if limit is not None:
        df = df.limit(limit)
    return df


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             date_format: str | None = None, multi_line: bool = True) -> DataFrame:
    """Headed CSV. Files without line breaks inside values can be split over several
    tasks with ``multi_line=False``. Without a schema every column is read as text (no inference
    pass); dates given as month/day/year are best parsed afterwards with
    :func:`daybook.functions.parse_mdy_date`, which accepts unpadded values."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.csv(path)


def scan_json_shards(spark: SparkSession, glob: str, schema: StructType | str,
                     multi_line: bool = True) -> DataFrame:
    """Numbered JSON export files (each one array or object) as one table."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(glob)


def read_declared(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read files under a declared schema, failing when the columns of any file
    differ from it by name or type. Each file's footer is read by a small task of
    its own, many at a time; no data is scanned."""
    want = {f.name: f.dataType for f in schema.fields}

    def check(file: str) -> None:
        have = {f.name: f.dataType for f in spark.read.format(fmt).load(file).schema.fields}
        if set(want) != set(have):
            raise ValueError(f"columns of {file} differ: missing {sorted(set(want) - set(have))}, "
                             f"unexpected {sorted(set(have) - set(want))}")
        wrong = [n for n in want if want[n] != have[n]]
        if wrong:
            raise ValueError(f"column types of {file} differ from the declared schema: {wrong}")

    declared = spark.read.format(fmt).schema(schema).load(path)
    with ThreadPoolExecutor(32) as pool:
        list(pool.map(check, declared.inputFiles()))
    return declared


def scan_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """A database table or query read with parallel range partitions.

    ``table_or_query`` starting with SELECT is wrapped as a subquery. With a
    partition column, ``num_partitions`` tasks each read one range of it.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    text = table_or_query.strip()
    if text.lower().startswith("select"):
        reader = reader.option("dbtable", f"({text}) AS src")
    else:
        reader = reader.option("dbtable", text)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def csv_headers(spark: SparkSession, folder: str, suffix: str = ".csv") -> dict[tuple[str, ...], list[str]]:
    """The files of a folder by their column names; a file without a first line has none and is left out.

    Tasks read the lines and each file's first one is kept, so the driver opens no file.
    """
    lines = spark.read.option("pathGlobFilter", f"*{suffix}").text(folder)
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    first = (lines.select("value", F.col("_metadata.file_path").alias("file"), place.alias("place"))
             .groupBy("file").agg(F.min_by("value", "place").alias("header")).where("header <> ''"))
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in first.sort("file").collect():
        groups.setdefault(tuple(next(csv.reader([row.header.lstrip("\ufeff")]))), []).append(unquote(row.file))
    return groups


def union_csv_folder(spark: SparkSession, folder: str, suffix: str = ".csv") -> DataFrame:
    """Stack every CSV file of a folder by column name.

    Files are grouped by their header so each group is one parallel read;
    groups are stacked by name, missing columns null, duplicates kept. Empty
    files are skipped. All columns are text.
    """
    groups = csv_headers(spark, folder, suffix)
    if not groups:
        raise ValueError(f"no CSV files in {folder}")
    out = None
    for header, files in groups.items():
        schema = ", ".join(f"`{c}` string" for c in header)
        part = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
                .option("enforceSchema", False).schema(schema).csv(files))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def with_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    return df.withColumn(name, F.input_file_name())
