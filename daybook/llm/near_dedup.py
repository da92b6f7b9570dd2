"""Near-duplicate documents by SimHash, found through distances to reference fingerprints.

The Hamming distances of a fingerprint to a fixed set of pivots are its
coordinates. By the triangle inequality, no coordinate of two fingerprints at
most ``r`` bits apart differs by more than ``r``. Fingerprints meet in cells that
share enough bits to be small, sorted by their first coordinate. Pairs whose
coordinates lie too far apart are discarded, survivors verified by counting bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from daybook.llm.common import settle, text_key
from daybook.llm.graph import connected_components
from daybook.llm.textbytes import LOWER
from daybook.operators.skew import skew_split_join
from daybook.shipping import ship_by_value
from daybook.tables import read_table

ship_by_value(__name__)

#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE, MAX_BITS = 3, 3
SEED = 42
#: Reference fingerprints in the table of distances.
PIVOTS = 8
#: Pairs looked at together.
PAIRS = 1 << 20
LOWER_CASE = bytes(LOWER)


def pivots(n: int = PIVOTS) -> list[int]:
    """The first ``n`` Walsh patterns of 64 bits. Any two are 32 bits apart, so each distance tells something new."""
    return [sum(((i & (2 * k + 1)).bit_count() & 1) << i for i in range(64)) for k in range(n)]


def simhash(text: bytes, shingle: int) -> int:
    """Each bit is set if it is set in more than half of the hashes of the text's shingles; 0 without words."""
    words = text.translate(LOWER_CASE).split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle)] if len(words) > shingle else [[x] for x in words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(x), SEED) for x in zip(*parts)), np.uint64)
    bits = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        bits += np.unpackbits(hashes[low:low + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, version, fp`` of each document: ``version`` is a hash of its text, ``fp`` 64 bits as a long.

    A null text has no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            found = np.fromiter((simhash(x.as_py() or b"", shingle) for x in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                             names=["doc_id", "version", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(F.col("text")), "text").mapInArrow(run, f"doc_id {kind}, version long, fp long")


def cells(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Every cell of each fingerprint: ``cell, near, fp`` with ``near`` the distance to the first pivot.

    Cut into one part more than the bits that may differ, two linked fingerprints
    agree in a whole part, and likewise in a part of what remains. A cell is the
    place and content of two such parts: 28 shared bits for three differing ones.
    """
    n, fp = max_bits + 1, F.col("fp")
    cuts = lambda low, high: [(low + (high - low) * i // n, low + (high - low) * (i + 1) // n) for i in range(n)]
    keys = []
    for first in cuts(0, 64):
        width = first[1] - first[0]
        turned = F.shiftleft(fp, 64 - first[1]).bitwiseOR(F.shiftrightunsigned(fp, first[1])) if first[1] < 64 else fp
        for second in cuts(0, 64 - width):
            mask = ((1 << width) - 1 << 64 - width) | ((1 << second[1]) - (1 << second[0]))
            keys.append(F.struct(F.lit(len(keys)).alias("place"),
                                 turned.bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("bits")))
    first_pivot = pivots(1)[0]
    return prints.select(F.explode(F.array(*keys)).alias("cell"), "fp",
                         F.bit_count(fp.bitwiseXOR(F.lit(first_pivot - (first_pivot >> 63 << 64)))).alias("near"))


def _union(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the groups of each pair; a group is labelled with its first member."""
    while True:
        a, b = label[i], label[j]
        if not (differ := a != b).any():
            return label
        np.minimum.at(label, np.maximum(a, b)[differ], np.minimum(a, b)[differ])
        while (label != (label := label[label])).any():
            pass


def _links(batches: Iterator[pa.RecordBatch], max_bits: int, table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Links that connect what the cells connect, from rows sorted by cell and first distance.

    Only rows that the next batch can still reach are kept in memory.
    """
    cell, fp = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        new = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        old, cell = len(fp), np.concatenate([cell, new])
        fp = np.concatenate([fp, batch.column(2).to_numpy().view(np.uint64)])
        near = np.bitwise_count(fp[:, None] ^ table).astype(np.int16)
        run = np.concatenate([[0], np.cumsum((cell[1:] != cell[:-1]).any(1))]) * 256
        reach = np.searchsorted(run + near[:, 0], run + near[:, 0] + max_bits, "right")
        begin = np.maximum(np.arange(len(fp)) + 1, old)
        count = np.maximum(reach - begin, 0)
        total, label, low = np.cumsum(count), np.arange(len(fp)), 0
        while low < len(fp):
            done = total[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(total, done + PAIRS, "right")))
            i = np.repeat(np.arange(low, high), count[low:high])
            j = np.arange(len(i)) + np.repeat(begin[low:high] - (total[low:high] - count[low:high] - done), count[low:high])
            for p in range(1, len(table)):
                close = np.abs(near[i, p] - near[j, p]) <= max_bits
                i, j = i[close], j[close]
            same = np.bitwise_count(fp[i] ^ fp[j]) <= max_bits
            label, low = _union(label, i[same], j[same]), high
        linked = np.flatnonzero(label != np.arange(len(fp)))
        yield pa.RecordBatch.from_arrays([pa.array(fp[linked].view(np.int64)), pa.array(fp[label[linked]].view(np.int64))],
                                         names=["a", "b"])
        if len(fp):
            rest = slice(int(np.searchsorted(run + near[:, 0], run[-1] + near[-1, 0] - max_bits)), None)
            cell, fp = cell[rest], fp[rest]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fp``) whose components are those of all pairs in reach."""
    table = np.array(pivots(), np.uint64)
    rows = cells(prints, max_bits).select("cell.place", "cell.bits", "fp", "near")
    return (rows.repartition("place", "bits").sortWithinPartitions("place", "bits", "near")
            .mapInArrow(lambda batches: _links(batches, max_bits, table), "a long, b long"))


def group_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp, group, component_id`` of each distinct fingerprint; a component is named by its smallest ``doc_id``."""
    first = settle(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    groups = settle(connected_components(link_fingerprints(first, max_bits)))
    names = (groups.join(first, groups.node == first.fp).groupBy("component").agg(F.min("first").alias("least")))
    return (first.join(groups.join(names, "component").select(F.col("node").alias("fp"), "component", "least"), "fp", "left")
            .select("fp", F.coalesce("component", "fp").alias("group"), F.coalesce("least", "first").alias("component_id")))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, version, fp, component_id`` of each document.

    Documents are linked if their fingerprints differ in at most ``max_bits``; a
    component is named by its smallest ``doc_id``. Rows may share an id or a text.
    """
    prints = settle(fingerprints(docs, shingle))
    by_print = group_fingerprints(prints, max_bits).select("fp", "component_id")
    return skew_split_join(prints, by_print, ["fp"]).select("doc_id", "version", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group, with all its columns: that with the smallest id, and of several texts under it one.

    Rows without an id are taken only where their group has no other. Which of several
    rows with equal id and text stays is not fixed.
    """
    prints = settle(fingerprints(docs, shingle))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    least = prints.groupBy("fp").agg(F.min(row).alias("row"))
    kept = (least.join(group_fingerprints(prints, max_bits), "fp").groupBy("group").agg(F.min("row").alias("row"))
            .select(F.xxhash64("row.doc_id").alias("id"), "row.version"))
    keyed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), F.xxhash64("doc_id").alias("id"),
                        text_key(F.col("text")).alias("version"))
    return keyed.join(kept, ["id", "version"], "left_semi").dropDuplicates(["id", "version"]).select("document.*")


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
