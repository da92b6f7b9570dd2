"""Document fingerprints by weighted SimHash, and a search for all within a Hamming radius.

Every pair of neighbouring words is a term, weighted by its length. Its hash
votes on each bit with that weight, and the sign of the sum decides. Four votes are
added up at a time in the 16-bit lanes of one long. The search keeps one table for
each block of bits: fingerprints within the radius agree in at least one block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from daybook.llm.common import settle, text_key
from daybook.operators.skew import skew_split_join
from daybook.tables import read_table

#: Hashes of 64 bits for each term; a fingerprint has as many bits together.
HASHES = 2
BITS = 64 * HASHES
#: Largest weight of a term, and terms summed in one go: together they fit a lane.
MOST_WEIGHT, TERMS_AT_ONCE = 15, 2048
LANES, FIRST_BITS = 0x0000200040008001, 0x0001000100010001
#: Neighbours differ in at most this many bits, and every how many-th document id asks for its neighbours.
RADIUS, ASKING = 3, 20
BETWEEN_WORDS = r"[\s\p{Punct}]+"


def _terms(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Place, weight and hashes of each pair of neighbouring words; the last word stands alone.

    A text without words has one row without a weight. Pairs are hashed as rows, which Spark
    compiles; inside a function over arrays it would interpret each call.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), BETWEEN_WORDS), "")
    following = F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1)))
    pairs = texts.select(*keys, words.alias("_words")).select(
        *keys, F.posexplode_outer(F.arrays_zip(F.col("_words").alias("a"), following.alias("b"))).alias("pos", "pair"))
    a, b = F.col("pair.a"), F.col("pair.b")
    weight = F.when(a.isNotNull(), F.least(F.length(a) + F.coalesce(F.length(b), F.lit(0)), F.lit(MOST_WEIGHT))).cast("long")
    return pairs.select(*keys, "pos", weight.alias("w"), *[F.xxhash64(F.lit(i), a, b).alias(f"h{i}") for i in range(HASHES)])


def add_fingerprints(texts: DataFrame) -> DataFrame:
    """The other columns of ``texts`` with the ``fp`` of column ``text``: an array of ``HASHES`` longs.

    Equal texts get equal fingerprints; a text without words has only zeros. Rows
    that are equal in all columns are merged.
    """
    keys = [c for c in texts.columns if c != "text"]
    terms = _terms(texts, keys).withColumn("_part", F.expr(f"pos div {TERMS_AT_ONCE}"))
    lanes = {f"v{i}_{k}": F.sum(F.col("w") * (F.shiftrightunsigned(f"h{i}", 4 * k).bitwiseAND(F.lit(15)) * F.lit(LANES))
                                .bitwiseAND(F.lit(FIRST_BITS))) for i in range(HASHES) for k in range(16)}
    sums = terms.groupBy(*keys, "_part").agg(F.sum("w").alias("w"), *[v.alias(c) for c, v in lanes.items()])
    votes = [F.sum(F.shiftrightunsigned(c, 16 * lane).bitwiseAND(F.lit(0xFFFF))) for c in lanes for lane in range(4)]
    total = sums.groupBy(*keys).agg(F.sum("w").alias("_w"), F.array(*votes).alias("_votes"))
    value = lambda i: F.aggregate(F.slice("_votes", 64 * i + 1, 64), F.struct(F.lit(0).cast("long").alias("fp"), F.lit(0).alias("at")),
                                  lambda s, v: F.struct(
        s.fp.bitwiseOR(F.when(v * 2 > F.col("_w"), F.call_function("shiftleft", F.lit(1).cast("long"), s.at))
                       .otherwise(F.lit(0).cast("long"))).alias("fp"), (s.at + 1).alias("at")), lambda s: s.fp)
    return total.select(*keys, F.array(*[value(i) for i in range(HASHES)]).alias("fp"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree: about a half for unrelated texts, 1 for equal ones."""
    differing = reduce(Column.__add__, [F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(HASHES)])
    return 1 - differing / BITS


def as_hex(fp: Column) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(fp[i]), 16, "0") for i in range(HASHES)]))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """Every distinct ``fp`` of ``prints`` at most ``radius`` bits from one of ``queries``: ``query, fp, bits``.

    The bits are dealt into ``radius + 1`` blocks. Each has a table of all
    fingerprints with that block in front, which is where a query looks.
    """
    bits = F.concat(*[F.lpad(F.conv(F.hex(F.col("fp")[i]), 16, 2), 64, "0") for i in range(HASHES)])
    cuts = [BITS * i // (radius + 1) for i in range(radius + 2)]
    blocks = F.array(*[F.substring(bits, low + 1, high - low) for low, high in zip(cuts, cuts[1:])])
    table = lambda rows: rows.select("fp").distinct().select("fp", F.posexplode(blocks).alias("block", "front"))
    differing = (F.lit(1) - likeness(F.col("query"), F.col("fp"))) * BITS
    return (table(queries).withColumnRenamed("fp", "query").join(table(prints), ["block", "front"])
            .select("query", "fp", differing.cast("int").alias("bits")).where(F.col("bits") <= radius).distinct())


def neighbours(prints: DataFrame, radius: int = RADIUS, asking: int = ASKING) -> DataFrame:
    """``id, near_ids`` for each document whose id is divisible by ``asking``, searched among all documents.

    ``near_ids`` holds the smallest ``doc_id`` of every different fingerprint within the radius,
    the document's own included. Copies share a fingerprint, so no list grows with their number.
    """
    asked = prints.where(F.col("id.doc_id") % asking == 0).select("id", "fp")
    first = prints.groupBy("fp").agg(F.min("id.doc_id").alias("first"))
    near = (within_radius(asked, prints, radius).join(first, "fp")
            .groupBy(F.col("query").alias("fp")).agg(F.sort_array(F.collect_list("first")).alias("near_ids")))
    return skew_split_join(asked, near, ["fp"]).select("id", "near_ids")


def predecessors(ids: DataFrame) -> DataFrame:
    """``id, before, n_before`` for ``id, n``: the next larger id, or the smallest one for the largest.

    Ids are range-partitioned and linked within each part; only the ends of the parts meet in one place.
    """
    parts = settle(ids.repartitionByRange("id").withColumn("part", F.spark_partition_id()))
    larger = Window.partitionBy("part").orderBy("id")
    ends = parts.groupBy("part").agg(F.min(F.struct("id", "n")).alias("first"))
    across = Window.orderBy("part")
    after = ends.select("part", F.coalesce(F.lead("first").over(across), F.first("first").over(across)).alias("after"))
    linked = parts.withColumn("next", F.lead(F.struct("id", "n")).over(larger)).join(after, "part")
    return linked.select("id", F.coalesce("next", "after").alias("b")).select(
        "id", F.col("b.id").alias("before"), F.col("b.n").alias("n_before"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """How far fingerprints follow an edit of half the text.

    The last half of each document is replaced by the beginning of the next one in
    descending id order. Returns ``id`` (of ``doc_id`` and a hash of the text), ``n_chars``,
    ``edited_sha256``, both fingerprints, and the likeness of the document's to the
    edited text's and to the next document's. ``near_ids`` are those of :func:`neighbours`,
    null for documents that don't ask. Repeated rows count once.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.struct("doc_id", text_key(text).alias("version")).alias("id"), text.alias("text"))
    sizes = texts.select("id", F.length("text").alias("n")).distinct()
    links = settle(predecessors(sizes))
    own = settle(add_fingerprints(texts.select("id", F.length("text").cast("long").alias("n_chars"), "text")))
    heads = (texts.join(links.hint("shuffle_hash"), "id")
             .select(F.col("before").alias("id"), F.expr("left(text, n_before div 2)").alias("head")))
    kept = F.expr("left(text, length(text) - length(text) div 2)")
    edited = texts.join(heads, "id").select("id", F.concat(kept, "head").alias("text"))
    changed = add_fingerprints(edited.select("id", F.sha2("text", 256).alias("edited_sha256"), "text"))
    following = own.join(links, "id").select(F.col("before").alias("id"), F.col("fp").alias("next_fp"))
    return (own.join(changed.withColumnRenamed("fp", "edited_fp"), "id").join(following, "id").join(neighbours(own), "id", "left")
            .select("id", "n_chars", "edited_sha256", "fp", "edited_fp",
                    likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
                    likeness(F.col("fp"), F.col("next_fp")).alias("near_next"), "near_ids"))


def fingerprint_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, how alike they are, and neighbours within a few bits."""
    return compare_edits(read_table(spark, tables, "documents")).select(
        "id.doc_id", "n_chars", "edited_sha256", as_hex(F.col("fp")).alias("fingerprint"),
        as_hex(F.col("edited_fp")).alias("edited_fingerprint"), "near_edited", "near_next", "near_ids")
