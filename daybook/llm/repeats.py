"""Removal of long byte strings that occur more than once in a corpus.

A rolling hash picks triggers in the text: the smallest hash in reach of each
window of the wanted length. Equal windows have the same trigger at the same
distance, so triggers cut repeated text into the same phrases wherever it stands
(the parse), and only phrases are compared across the corpus, not positions.

A phrase stands for a run of neighbouring window starts. If all it covers occurs
elsewhere as well, all of its windows repeat. If only the part common to all of
its windows does, which happens at the ends of repeated passages, its windows are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.llm.common import settle
from daybook.llm.textbytes import Hashes, groups, mix
from daybook.shipping import ship_by_value
from daybook.tables import read_table

ship_by_value(__name__)

#: Bytes of a string that counts as repeated.
LENGTH = 400
#: Bytes that make a trigger.
TRIGGER = 12
#: Most window starts in a phrase.
STARTS = 96


def _phrases(data: np.ndarray, bounds: np.ndarray, length: int) -> list[np.ndarray]:
    """``core`` and ``whole`` hash, first and last window start of each phrase; windows don't cross texts."""
    n = max(len(data) - length + 1, 0)
    start = np.flatnonzero(np.arange(n) + length <= np.repeat(bounds[1:], np.diff(bounds))[:n])
    if not len(start):
        return [np.zeros(0, np.uint64)] * 2 + [start] * 2
    hashes, starts = Hashes(data), min(STARTS, length)
    width = min(TRIGGER, length)
    at = np.arange(len(data) - width + 1)
    least = hashes.of(at, at + width) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    reach, size = length - width + 1, 1
    while size * 2 <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[reach - size:][:n])
    trigger = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    part = (trigger - start) // starts
    new = (trigger[1:] != trigger[:-1]) | (part[1:] != part[:-1]) | (start[1:] != start[:-1] + 1)
    low = np.concatenate([[0], np.flatnonzero(new) + 1])
    first, last, trigger, part = start[low], start[np.append(low[1:], len(start)) - 1], trigger[low], part[low].astype(np.uint64)
    core = trigger - part.astype(np.int64) * starts
    return [hashes.of(core, core + length - starts + 1) ^ mix(part + np.uint64(1)),
            hashes.of(first, last + length) ^ mix((trigger - first).astype(np.uint64)), first, last]


def parse(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """The phrases of each text: ``id, core, whole, first, last`` with two hashes and window starts in bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, bounds in groups(batch.column(1)):
                core, whole, first, last = _phrases(data, bounds, length)
                text = np.searchsorted(bounds, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + row)), pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)),
                     pa.array((first - bounds[text]).astype(np.int32)), pa.array((last - bounds[text]).astype(np.int32))],
                    names=["id", "core", "whole", "first", "last"])

    return texts.mapInArrow(run, "id long, core long, whole long, first int, last int")


def window_hashes(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id, start, h`` of every window in the ``runs`` of a text (first columns ``id, text, runs``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in groups(batch.column(1)):
                runs = batch.column(2).slice(row, end - row)
                text, runs = np.repeat(bounds[:-1], runs.value_lengths().to_numpy()), runs.flatten()
                first, last = (runs.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                count = last - first + 1
                which = np.repeat(np.arange(len(count)), count)
                start = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + first[which]
                place = start + text[which]
                found = Hashes(data).of(place, place + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.searchsorted(bounds, place, "right") - 1 + row)),
                     pa.array(start.astype(np.int32)), pa.array(found)], names=["id", "start", "h"])

    return texts.mapInArrow(run, "id long, start int, h long")


def repeated_windows(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id, runs``: the window starts of each text whose string also starts elsewhere in the corpus.

    Other columns of ``texts`` come along to the windows, so that a later join of the
    same table by ``id`` finds its rows already shuffled.
    """
    phrases = parse(texts.select("id", "text"), length)
    cores = (phrases.groupBy("core").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"))
             .where("n > 1").drop("n"))
    shared = settle(phrases.join(cores, "core").drop("core"))
    mixed = shared.where("mixed").drop("mixed")
    wholes = mixed.groupBy("whole").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "last")).alias("one"))
    wholes = settle(wholes)
    same = mixed.join(wholes.where("n > 1").select("whole"), "whole", "left_semi")
    ends = (wholes.select("one.*").groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    others = [c for c in texts.columns if c not in ("id", "text")]
    windows = window_hashes(texts.join(ends.hint("shuffle_hash"), "id").select("id", "text", "runs", *others), length)
    again = windows.groupBy("h").agg(F.count("*").alias("n")).where("n > 1").select("h")
    single = windows.join(again, "h", "left_semi").select("id", F.col("start").alias("first"), F.col("start").alias("last"))
    found = shared.where("not mixed").select("id", "first", "last").unionByName(same.select("id", "first", "last"))
    return found.unionByName(single).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte that a repeated string of ``length`` bytes covers out of each text.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` and the remaining bytes as ``kept``.
    Strings don't cross documents and are judged on the input; all their occurrences
    go, overlapping ones as well. A null text is empty. Repeated rows are repeats of each other.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("id"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    runs = repeated_windows(keyed, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                text, kept, end, removed, spans = text.as_py(), [], 0, 0, 0
                if found.is_valid:
                    first, last = (found.values.field(i).to_numpy() for i in (0, 1))
                    order = np.argsort(first, kind="stable")
                    first, stop = first[order], np.maximum.accumulate(last[order] + length)
                    new = np.flatnonzero(np.concatenate([[True], first[1:] > stop[:-1]]))
                    for low, high in zip(first[new], stop[np.append(new[1:], len(first)) - 1]):
                        kept.append(text[end:low])
                        end, removed, spans = high, removed + int(high - low), spans + 1
                rows.append((len(text), removed, spans, b"".join([*kept, text[end:]])))
            columns = zip(*rows) if rows else [[]] * 4
            types = pa.int64(), pa.int64(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(x, t) for x, t in zip(columns, types)]],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (keyed.join(runs.hint("shuffle_hash"), "id", "left").select("doc_id", "text", "runs")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeat_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: bytes, bytes and spans removed, and the SHA-256 of what is left."""
    return remove_repeats(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
