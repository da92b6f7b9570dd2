"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame that is
written and read again as the next stage's ``docs``. All but the last return
documents with the columns they came with. ``tables`` is the folder that holds
the other tables a stage needs (``labels``, ``benchmark``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from daybook.llm import contamination, line_dedup, near_dedup, packing, toxicity
from daybook.session import run_folder
from daybook.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, tables, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep a line that several documents share only in the first of them."""
    return line_dedup.drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut documents into pieces of token ids and place them in sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written to the shared folder before the next."""
    docs, folder = read_table(spark, tables, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
