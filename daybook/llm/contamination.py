"""Benchmark decontamination over a positional inverted index.

The index stores postings of the corpus: term, document, word position and the
words around it. A passage of a test item is looked up by its rarest terms, as
counted over the whole corpus, so only those terms need postings. Each posting
meets the item positions of its term, and the words around both are aligned to
give the exact run of words they share. Passages with some words changed are found
by the rarest terms of their item, which then lie about as far apart as in the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from daybook.llm.common import broadcast_if_small, settle, text_key
from daybook.llm.textbytes import LOWER, Hashes, byte_class, groups, spans
from daybook.shipping import ship_by_value
from daybook.tables import read_table

ship_by_value(__name__)

#: Consecutive words that a document must share with an item.
WINDOW = 10
#: Terms by which a changed passage is looked up, the share of them it must hold, and the words by which they may shift.
RARE_TERMS, RARE_SHARE, SLACK = 5, 0.6, 5
#: Words are runs of digits, letters and bytes beyond ASCII, with A-Z lower-cased.
IN_WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Terms looked up in one pass over the corpus; larger sets take several passes.
TERMS_PER_PASS = 1 << 22


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and the first word of each text."""
    data = LOWER[data]
    starts, ends, index = spans(IN_WORD[data], bounds)
    return Hashes(data).of(starts, ends).view(np.int64), index


def _find(terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of the terms that are in a sorted set."""
    if not len(wanted):
        return np.zeros(0, np.int64)
    return np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)] == terms)


def _neighbours(terms: np.ndarray, at: np.ndarray, count: np.ndarray, step: int) -> pa.ListArray:
    """The ``count`` terms next to each position, nearest first."""
    edges = np.concatenate([[0], np.cumsum(count)])
    far = np.arange(edges[-1]) - np.repeat(edges[:-1], count) + 1
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(terms[np.repeat(at, count) + step * far]))


def _postings(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None, reach: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, bounds in groups(batch.column(1)):
            terms, index = _terms(data, bounds)
            at = np.arange(len(terms)) if wanted is None else _find(terms, wanted)
            text = np.searchsorted(index, at, "right") - 1
            before, after = np.minimum(at - index[text], reach), np.minimum(index[text + 1] - 1 - at, reach)
            sizes = pa.nulls(end - first, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.concatenate([np.arange(first, end), first + text]))),
                pa.concat_arrays([pa.nulls(end - first, pa.int64()), pa.array(terms[at])]),
                pa.array(np.concatenate([np.diff(index), at - index[text]])),
                pa.concat_arrays([sizes, _neighbours(terms, at, before, -1)]),
                pa.concat_arrays([sizes, _neighbours(terms, at, after, 1)]),
            ], names=["id", "term", "pos", "before", "after"])


def positional_index(texts: DataFrame, terms: np.ndarray | None = None, reach: int = WINDOW - 1) -> DataFrame:
    """Postings ``id, term, pos, before, after`` of a table of ids and texts.

    Terms are 64-bit hashes; ``terms`` (sorted) limits which get postings. ``before``
    and ``after`` hold up to ``reach`` terms on either side, nearest first. Each
    text also has one row without a term, whose ``pos`` is its number of words.
    """
    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(lambda batches: _postings(batches, terms, reach),
                            f"id {id_type}, term long, pos long, before array<long>, after array<long>")


def count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """How often the corpus has each of the sorted ``terms``: ``term, uses``, without those that it lacks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, _, data, bounds in groups(batch.column(0)):
                found = _terms(data, bounds)[0]
                total += np.bincount(np.searchsorted(terms, found[_find(found, terms)]), minlength=len(terms))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms[used]), pa.array(total[used])], names=["term", "uses"])

    return docs.select("text").mapInArrow(count, "term long, uses long").groupBy("term").agg(F.sum("uses").alias("uses"))


def keyed(rows: DataFrame, key: str) -> DataFrame:
    """``id, text`` where the id holds the key and a hash of the text, so that rows may share a key."""
    return rows.select(F.struct(F.col(key).alias("key"), text_key(F.col("text")).alias("version")).alias("id"), "text")


def _passes(rows: DataFrame) -> list[np.ndarray]:
    """The distinct terms of some item places, sorted and cut into sets for one pass each."""
    terms = np.sort(rows.select("term").distinct().toPandas()["term"].to_numpy(np.int64))
    return np.array_split(terms, max(1, -(-len(terms) // TERMS_PER_PASS)))


def item_places(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The index of the test items, with their size ``n`` and the run length ``need`` that counts as a match."""
    rows = settle(positional_index(keyed(items, "item_id").distinct(), None, window - 1))
    sizes = rows.where("term is null").select("id", F.col("pos").alias("n"))
    return rows.where("term is not null").join(sizes, "id").withColumn("need", F.least("n", F.lit(window)))


def with_uses(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Item places with the corpus count of their term."""
    counts = reduce(DataFrame.unionByName, [count_terms(docs, terms) for terms in _passes(places)])
    return places.join(counts, "term", "left").withColumn("uses", F.coalesce("uses", F.lit(0)))


def rarest_places(places: DataFrame, window: int = WINDOW) -> DataFrame:
    """The place of the rarest term of each item window; windows with a term that the corpus lacks have none."""
    over = Window.partitionBy("id").orderBy("pos").rowsBetween(0, window - 1)
    picked = (places.withColumn("best", F.min(F.struct("uses", "term", "pos")).over(over))
              .where("pos <= n - need and best.uses > 0").select("id", F.col("best.pos").alias("pos")).distinct())
    return places.join(picked, ["id", "pos"])


def _shared(a: str, b: str) -> Column:
    """How many terms two lists have in common at their start."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a))


def phrase_matches(index: DataFrame, places: DataFrame) -> DataFrame:
    """Runs of words that documents share with items: ``id, item_id, first, last`` (word positions).

    A run has at least the words that the item place needs. Long shared passages come as overlapping runs.
    """
    spots = places.select("term", F.col("id.key").alias("item_id"), "need", F.col("before").alias("b"), F.col("after").alias("a"))
    return (index.join(broadcast_if_small(spots, 64 + 16 * WINDOW), "term")
            .withColumns({"left": _shared("before", "b"), "right": _shared("after", "a")})
            .where("left + right + 1 >= need")
            .select("id", "item_id", F.expr("pos - left").alias("first"), F.expr("pos + right").alias("last")))


def rarest_terms(places: DataFrame, terms: int = RARE_TERMS, window: int = WINDOW) -> DataFrame:
    """A place for each of an item's rarest terms that the corpus has, and how many of them a document must ``hold``.

    Items shorter than a window need all of them, at the same distances.
    """
    item = Window.partitionBy("id")
    share = F.when(F.col("n") < window, 1.0).otherwise(RARE_SHARE)
    return (places.dropDuplicates(["id", "term"])
            .withColumn("hold", F.ceil(share * F.least(F.count("*").over(item), F.lit(terms)))).where("uses > 0")
            .withColumn("r", F.row_number().over(item.orderBy("uses", "term"))).where(F.col("r") <= terms)
            .select("term", F.col("id").alias("item"), F.col("pos").alias("at"), "hold", (F.col("n") < window).alias("short"),
                    F.concat("before", "after").alias("around")))


def near_matches(index: DataFrame, rare: DataFrame, slack: int = SLACK) -> DataFrame:
    """Documents that hold an item's rarest terms about as far apart as the item does: ``id, item_id``.

    Postings are shifted by the term's place in the item, and the shifted positions must
    lie within ``slack`` words. A posting counts if half of the item's words around the
    term are around it too.
    """
    near = Window.partitionBy("id", "item").orderBy("start").rangeBetween(0, slack)
    alike = F.size(F.array_intersect(F.concat("before", "after"), "around")) * 2 >= F.size(F.array_distinct("around"))
    step = F.when(F.col("short"), slack + 1).otherwise(1)
    return (index.join(broadcast_if_small(rare, 64 + 16 * WINDOW), "term").where(alike)
            .select("id", "item", "term", "hold", ((F.col("pos") - F.col("at")) * step).alias("start"))
            .withColumn("met", F.size(F.collect_set("term").over(near))).where(F.col("met") >= F.col("hold"))
            .select("id", F.col("item.key").alias("item_id")).distinct())


def proximity_matches(docs: DataFrame, items: DataFrame, terms: int = RARE_TERMS, slack: int = SLACK) -> DataFrame:
    """Documents with a passage close to an item: ``doc_id, item_id``; see :func:`near_matches`."""
    rare = settle(rarest_terms(with_uses(docs, item_places(items)), terms))
    index = reduce(DataFrame.unionByName, [positional_index(keyed(docs, "doc_id"), part) for part in _passes(rare)])
    return near_matches(index, rare, slack).select(F.col("id.key").alias("doc_id"), "item_id").distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document ``id`` (see :func:`keyed`): ``n_words``, ``n_hit`` words in matches and the ``items`` matched.

    ``near_items`` are those found by proximity, whether or not they match word for word. A null or empty text has no words; items without words match nothing.
    """
    used = settle(with_uses(docs, item_places(items, window)))
    places, rare = settle(rarest_places(used, window)), settle(rarest_terms(used, window=window))
    index = settle(reduce(DataFrame.unionByName, [
        positional_index(keyed(docs, "doc_id"), terms, window - 1) for terms in _passes(places.select("term").union(rare.select("term")))]))
    runs = F.sort_array(F.collect_set(F.struct("first", "last")))
    new = lambda s, r: F.greatest(r["last"] - F.greatest(r["first"] - 1, s.end), F.lit(0))
    covered = F.aggregate(runs, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end")),
                          lambda s, r: F.struct((s.n + new(s, r)).alias("n"), F.greatest(s.end, r["last"]).alias("end")),
                          lambda s: s.n)
    found = phrase_matches(index.where("term is not null"), places).groupBy("id").agg(
        covered.alias("n_hit"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    near = near_matches(index.where("term is not null"), rare).groupBy("id").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("near_items"))
    sizes = index.where("term is null").select("id", F.col("pos").alias("n_words")).distinct()
    return sizes.join(found, "id", "left").join(near, "id", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *[F.coalesce(F.sort_array(c), F.array().cast("array<string>")).alias(c) for c in ("items", "near_items")])


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no passage with any item, neither word for word nor by proximity."""
    hit = contamination(docs, items, window).where("n_hit > 0 or size(near_items) > 0").select(F.col("id").alias("_hit"))
    own = F.struct(docs.doc_id.alias("key"), text_key(docs.text).alias("version"))
    return docs.join(hit, own == hit._hit, "left_anti")


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, the items they come from and the items found by proximity."""
    found = contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(F.col("id.key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "near_items")
