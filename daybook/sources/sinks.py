"""Writers that report what they wrote.

Row counts come from an ``Observation`` on the written plan, so reporting
costs no second scan.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, Observation, functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def _observe(df: DataFrame, counts: dict[str, Column] | None):
    obs = Observation(f"write-{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    for name, expr in (counts or {}).items():
        metrics.append(expr.alias(name))
    return df.observe(obs, *metrics), obs


def append_with_counts(df: DataFrame, target: str, partition_by=None,
                       extra_counts: dict[str, Column] | None = None,
                       fmt: str = "parquet") -> dict:
    """Append ``df`` to ``target`` and return ``{'rows': n, ...}``."""
    observed, obs = _observe(df, extra_counts)
    writer = observed.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    result = dict(obs.get)
    log.info("appended %s to %s", result, target)
    return result


def sink_append(df: DataFrame, target: str, partition_by=None) -> int:
    """Append to a table and return the number of rows written."""
    return append_with_counts(df, target, partition_by)["rows"]


def overwrite_partitions(df: DataFrame, target: str, partition_by) -> int:
    """Replace only the partitions present in ``df`` (dynamic overwrite).

    A rebalance on the partition columns gives each folder few writers (AQE
    splits a large partition and merges small ones), instead of every task
    writing a file into every folder.
    """
    df = df.hint("rebalance", *partition_by)
    observed, obs = _observe(df, None)
    (observed.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(target))
    return obs.get["rows"]


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns by name to ``schema``; missing columns become null and a
    column the schema lacks is an error."""
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"columns not in the declared schema: {extra}")
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def sink_typed(df: DataFrame, target: str, schema: StructType, partition_by=None) -> int:
    """Cast by name to the declared schema, append, and return the row count."""
    return sink_append(cast_to_schema(df, schema), target, partition_by)


def sink_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header row; quotes are escaped by doubling and edge
    spaces are kept."""
    (df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def sink_json_snapshot(df: DataFrame, target: str, key_cols, as_of, fields) -> int:
    """Store each row as one JSON document stamped with ``as_of``; null fields
    are written as JSON null rather than left out."""
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    snap = df.select(*key_cols, F.lit(as_of).cast("date").alias("as_of"), doc.alias("doc"))
    return sink_append(snap, target)


def write_quarantine(df: DataFrame, is_bad: Column, target: str, drop=()) -> dict:
    """Append the rows where ``is_bad`` holds to ``target``; return counts of
    good and bad rows, both measured on the one pass that writes."""
    obs = Observation(f"quarantine-{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs,
                          F.count(F.when(~is_bad, 1)).alias("good"),
                          F.count(F.when(is_bad, 1)).alias("bad"))
    observed.filter(is_bad).drop(*drop).write.mode("append").parquet(target)
    result = dict(obs.get)
    log.info("quarantine %s: %s", target, result)
    return result
