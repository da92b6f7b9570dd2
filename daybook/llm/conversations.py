"""Chat formatting: keep each logged conversation once, at its longest, and render it.

Chat services log a conversation again after every turn. Each turn gets a
rolling hash of all turns up to it. A conversation whose last hash equals an
inner hash of another is a snapshot of that longer one and is dropped by an
anti join. Only the maximal ones are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from daybook.llm.common import settle
from daybook.tables import read_table

#: Text before the role, between role and message, and after the message.
TEMPLATE = ("<|im_start|>", "\n", "<|im_end|>\n")


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn with the hash of its conversation up to it: ``conv_id, turn, h1, h2, n, p1, p2``.

    Turns are ordered by ``turn``, ties by a hash of their content; repeated rows count once. A
    null role or text hashes and renders as an empty one. Rows without a ``conv_id`` are left out.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashed = (turns.where("conv_id is not null")
              .select("conv_id", "turn", F.xxhash64(*said).alias("h1"), F.xxhash64(F.lit(1), *said).alias("h2"))
              .distinct())
    order = Window.partitionBy("conv_id").orderBy("turn", "h1", "h2")
    numbered = hashed.withColumn("n", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return numbered.select("*", F.bit_xor(F.xxhash64("n", "h1", "h2")).over(so_far).alias("p1"),
                           F.bit_xor(F.xxhash64("h2", "n", "h1")).over(so_far).alias("p2"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies`` of the conversations that no longer one begins with.

    Of equal conversations the smallest id stays; ``n_copies`` counts them.
    """
    prefixes = settle(turn_prefixes(turns).withColumn(
        "last", F.lead("n").over(Window.partitionBy("conv_id").orderBy("turn", "h1", "h2")).isNull()))
    whole = (prefixes.where("last").groupBy("n", "p1", "p2")
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")))
    inner = prefixes.where("not last").select("n", "p1", "p2").distinct()
    return (whole.join(inner, ["n", "p1", "p2"], "left_anti")
            .select("conv_id", F.col("n").cast("long").alias("n_turns"), "n_copies"))


def render(turns: DataFrame, kept: DataFrame, template=TEMPLATE) -> DataFrame:
    """``kept`` with the chat text of each conversation in ``text``, turns in order."""
    start, middle, end = template
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    lines = (turns.select("conv_id", "turn", F.xxhash64(role, text).alias("h1"),
                          F.xxhash64(F.lit(1), role, text).alias("h2"),
                          F.concat(F.lit(start), role, F.lit(middle), text, F.lit(end)).alias("line"))
             .join(kept, "conv_id", "left_semi"))
    ordered = F.sort_array(F.collect_set(F.struct("turn", "h1", "h2", "line")))
    chats = lines.groupBy("conv_id").agg(F.concat_ws("", F.transform(ordered, lambda x: x.line)).alias("text"))
    return kept.join(chats, "conv_id")


def format_conversations(turns: DataFrame, template=TEMPLATE) -> DataFrame:
    """The maximal conversations, rendered: ``conv_id, n_turns, n_copies, text``."""
    return render(turns, settle(maximal_conversations(turns)), template)


def chat_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every maximal conversation of the log as one chat-formatted training text."""
    return format_conversations(read_table(spark, tables, "conversations").select("conv_id", "turn", "role", "text"))
