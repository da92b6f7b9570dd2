"""Toxicity classifier learned from confirmed toxic texts and unlabelled ones.

Unlabelled text hides toxic documents, so it can't serve as the clean class.
The non-negative positive-unlabelled risk takes out their expected share, given
the class prior, and never lets the clean part of the risk fall below zero. The
model is linear in how often a text uses certain words and word beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybook.llm.common import settle
from daybook.llm.textbytes import LOWER, Hashes, byte_class, groups, spans
from daybook.shipping import ship_by_value
from daybook.tables import read_table

ship_by_value(__name__)

#: Most toxic and most unlabelled texts that the model is fitted on. Everything is scored.
TOXIC_TEXTS, UNLABELLED_TEXTS = 6000, 12000
#: Most terms in the model, and the toxic texts that a term needs.
TERMS, LEAST_TEXTS = 4096, 8
#: Bytes of a word's beginning that count as terms, besides the whole word.
BEGINNINGS = (4, 5, 6, 7, 8, 10)
#: A term's value grows with its share of the words up to this one.
FULL_SHARE = 0.02
THRESHOLD = 0.7
IN_WORD = byte_class((0x61, 0x7A), (0x80, 0xFF))


class Model(NamedTuple):
    """Sorted term hashes, their weights and the intercept."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float


def _values(data: np.ndarray, bounds: np.ndarray, terms: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term and value for each distinct term of some texts; ``terms`` limits them, and numbers are then their places."""
    data = LOWER[data]
    starts, ends, index = spans(IN_WORD[data], bounds)
    n = np.diff(index)
    text, hashes = np.repeat(np.arange(len(n)), n), Hashes(data)
    found, where = [hashes.of(starts, ends) ^ np.uint64(1)], [text]
    for size in BEGINNINGS:
        long = np.flatnonzero(ends - starts >= size)
        found.append(hashes.of(starts[long], starts[long] + size))
        where.append(text[long])
    found, where = np.concatenate(found).view(np.int64), np.concatenate(where)
    if terms is not None:
        at = np.minimum(np.searchsorted(terms, found), max(len(terms) - 1, 0))
        hit = terms[at] == found if len(terms) else np.zeros(len(found), bool)
        found, where = at[hit], where[hit]
    order = np.lexsort((found, where))
    found, where = found[order], where[order]
    first = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (where[1:] != where[:-1])])) if len(found) else np.zeros(0, int)
    count = np.diff(np.append(first, len(found)))
    return where[first], found[first], np.minimum(count / n[where[first]] / FULL_SHARE, 1.0)


def _common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per term: toxic texts with it, and its summed values in toxic and in unlabelled texts."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for first, end, data, bounds in groups(batch.column(0)):
            text, term, value = _values(data, bounds, None)
            term, place = np.unique(term, return_inverse=True)
            is_toxic = toxic[first:end][text]
            sums = [np.bincount(place, w, len(term)) for w in (is_toxic, value * is_toxic, value * ~is_toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(term), *[pa.array(x, pa.float64()) for x in sums]], names=["term", "n", "p", "u"])


def _vectors(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, bounds in groups(batch.column(0)):
            text, term, value = _values(data, bounds, terms)
            edges = pa.array(np.searchsorted(text, np.arange(end - first + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(first, end - first), pa.ListArray.from_arrays(edges, pa.array(term)),
                 pa.ListArray.from_arrays(edges, pa.array(value))], names=["toxic", "terms", "values"])


def fit(toxic: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray, n_terms: int, prior: float,
        rounds: int = 400, rate: float = 0.1, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the non-negative PU risk under the logistic loss, by Adam."""
    w, moment, scale = np.zeros(n_terms + 1), np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    w[-1] = np.log(prior / (1 - prior))
    share = np.where(toxic, 1 / toxic.sum(), 1 / (~toxic).sum())
    for k in range(1, rounds + 1):
        score = np.bincount(row, w[term] * value, len(toxic)) + w[-1]
        p = 1 / (1 + np.exp(-score))
        loss_if_clean = np.logaddexp(0, score) * share
        clean_risk = loss_if_clean[~toxic].sum() - prior * loss_if_clean[toxic].sum()
        slope = np.where(toxic, -prior * p, p) * share
        slope = -slope if clean_risk < 0 else slope + np.where(toxic, prior * (p - 1), 0) * share
        grad = np.append(np.bincount(term, slope[row] * value, n_terms), slope.sum())
        grad[:-1] += decay * w[:-1]
        moment, scale = 0.9 * moment + 0.1 * grad, 0.99 * scale + 0.01 * grad ** 2
        w -= rate * (moment / (1 - 0.9 ** k)) / (np.sqrt(scale / (1 - 0.99 ** k)) + 1e-8)
    return w[:-1], float(w[-1])


def held_out(doc_id: Column) -> Column:
    """A third of all ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on bounded samples of toxic and of unlabelled texts, none of them held out.

    The class prior is the toxic share of all labels that aren't held out. Without a
    toxic label, or without any other text, the model scores everything 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    pick = lambda ids, n: ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    positive = pick(known.where("toxic = 1").select("doc_id").distinct(), TOXIC_TEXTS).withColumn("toxic", F.lit(True))
    rest = docs.select("doc_id").where("doc_id is not null").where(~held_out(F.col("doc_id")))
    unlabelled = pick(rest, UNLABELLED_TEXTS).withColumn("toxic", F.lit(False))
    chosen = settle(positive.unionByName(unlabelled))
    sample = settle(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    n = {row["toxic"]: row["n"] for row in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2 or prior in (0.0, 1.0):
        return Model(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    sums = (sample.mapInArrow(_common_terms, "term long, n double, p double, u double").groupBy("term")
            .agg(F.sum("n").alias("n"), (F.sum("p") / n[True]).alias("p"), (F.sum("u") / n[False]).alias("u")))
    contrast = F.abs(F.col("p") - F.col("u")) / F.sqrt(F.col("p") + F.col("u"))
    best = sums.where(F.col("n") >= LEAST_TEXTS).orderBy(contrast.desc(), "term").limit(TERMS).toPandas()
    terms = np.sort(best["term"].to_numpy(np.int64))
    rows = sample.mapInArrow(lambda b: _vectors(b, terms), "toxic boolean, terms array<long>, values array<double>").toArrow()
    lists = rows["terms"].combine_chunks()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    toxic = rows["toxic"].to_numpy()
    flat = [rows[c].combine_chunks().flatten().to_numpy() for c in ("terms", "values")]
    return Model(terms, *fit(toxic.astype(bool), row, *flat, len(terms), prior))


def scores(model: Model) -> Column:
    """The toxicity from 0 to 1 of the column ``text``; texts without words get the score of the intercept."""
    terms, weights, intercept = model

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for first, end, data, bounds in groups(texts):
            text, term, value = _values(data, bounds, terms)
            total = np.bincount(text, weights[term] * value, end - first) + intercept
            parts.append(1 / (1 + np.exp(-np.clip(total, -700, 700))))
        return pa.array(np.concatenate(parts))

    return toxicity(F.coalesce("text", F.lit("")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    return docs.where(scores(train(docs, labels)) < threshold)


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and decision for every document, and whether its label was held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = docs.withColumn("toxicity", scores(train(docs, read_table(spark, tables, "labels"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
