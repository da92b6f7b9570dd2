"""Line de-duplication: a line repeated across documents stays only in the first.

Lines travel as two 64-bit hashes. They are range-partitioned by hash with a
secondary sort by document, and the first occurrences are streamed off each
sorted run. A line held by very many documents is split by a salt into several
runs whose winners meet in a second, small pass. What comes back to a document
is a bitmap of the lines it keeps, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from daybook.llm.common import ascii_lower, settle, text_key
from daybook.tables import read_table

#: White space stripped at both ends of a line before comparing.
EDGE_SPACE = " \t\n\x0b\x0c\r"
#: Shorter lines are never removed.
MIN_CHARS = 10
#: Runs that one line's documents are dealt over.
SALTS = 256


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every line that an earlier document already holds: ``id, text_id, pos``.

    Lines compare by their text without edge white space and with A-Z
    lower-cased. All copies inside the document with the smallest id are first
    occurrences. Rows that share an id count as one document; a null id sorts first.
    """
    line = F.trim(F.col("line"), F.lit(EDGE_SPACE))
    keys = settle(
        docs.select(F.col("doc_id").alias("id"), text_key(F.col("text")).alias("text_id"),
                    F.posexplode(_lines(ascii_lower(F.col("text")))).alias("pos", "line"))
        .where(F.char_length(line) >= min_chars)
        .select("id", "text_id", "pos", F.xxhash64(line).alias("h1"),
                F.xxhash64(F.lit(1), line).alias("h2"), F.pmod(F.hash("id"), F.lit(SALTS)).alias("salt")))
    in_run = Window.partitionBy("h1", "h2", "salt").orderBy("id")
    over_runs = Window.partitionBy("h1", "h2").orderBy("id")
    runs = keys.repartitionByRange("h1", "h2", "salt").withColumn("place", F.rank().over(in_run))
    winners = runs.where("place = 1").withColumn("place", F.rank().over(over_runs))
    return runs.where("place > 1").unionByName(winners.where("place > 1")).select("id", "text_id", "pos")


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document that loses lines: ``id, text_id, keep``.

    ``keep`` maps ``line number div 64`` to 64 bits, one for each line kept.
    Words without a removed line are left out, as are documents that lose nothing.
    """
    words = (repeated_lines(docs, min_chars)
             .groupBy("id", "text_id", F.shiftright("pos", 6).alias("word"))
             .agg(F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, pos & 63)"))).alias("bits")))
    return (words.groupBy("id", "text_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with only the kept lines in ``text``, joined by line feeds.

    Adds ``kept_lines`` as a struct of ``n_lines`` and ``n_dropped``. A null text is one empty line.
    """
    right = bitmaps.select(F.col("id").alias("_id"), F.col("text_id").alias("_text_id"),
                           F.col("keep").alias("_keep")).hint("shuffle_hash")
    joined = docs.join(right, docs.doc_id.eqNullSafe(F.col("_id"))
                       & (text_key(docs.text) == F.col("_text_id")), "left")
    lines = _lines(F.col("text"))
    bits = lambda i: F.coalesce(F.get(F.map_values("_keep"), F.array_position(F.map_keys("_keep"), F.shiftright(i, 6))
                                      .cast("int") - 1), F.lit(-1).cast("long"))
    kept = F.filter(lines, lambda _, i: F.getbit(bits(i), i.bitwiseAND(F.lit(63))) == 1)
    text = F.when(F.col("_keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    dropped = F.coalesce(F.aggregate(F.map_values("_keep"), F.lit(0),
                                     lambda n, word: n + 64 - F.bit_count(word)), F.lit(0))
    counts = F.struct(F.size(lines).cast("long").alias("n_lines"), dropped.cast("long").alias("n_dropped"))
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns if c != "kept_lines"],
                         counts.alias("kept_lines"))


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove repeated lines from whole documents; see :func:`apply_bitmaps`."""
    return apply_bitmaps(docs, keep_bitmaps(docs, min_chars))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the same columns, whatever their names, and without repeated lines in ``text``."""
    whole = docs.select("doc_id", "text", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"))
    found = dedup_lines(whole, min_chars)
    return found.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def line_dedup_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: lines before, lines removed and the SHA-256 of what is left."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "kept_lines.n_lines", "kept_lines.n_dropped",
                                    F.sha2("text", 256).alias("kept_sha256"))
