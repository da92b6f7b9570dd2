"""Documents rearranged so that a model learns to fill in the middle of a text.

A text is cut at two places drawn from its id. Places are numbers of characters or
lines, texts are bytes, so every cut needs the offset of a boundary from its number.
The boundaries of many texts form one compressed set: containers of runs, arrays or
bitmaps with the number of boundaries before each. The container is found by search in
these sums, the boundary by selection inside the container.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybook.llm.textbytes import groups
from daybook.shipping import ship_by_value
from daybook.tables import read_table

ship_by_value(__name__)

#: Stand before the prefix, the suffix and the middle of a text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts of a hundred that are rearranged, and those of a hundred of them that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
FIELDS = "n long, form string, prefix_units long, middle_units long, output string"
#: Offsets of a container.
WIDTH = 1 << 16


class Runs:
    """Offsets as stretches without gaps."""

    def __init__(self, offsets: np.ndarray) -> None:
        self.before = np.flatnonzero(np.diff(offsets, prepend=-2) != 1)
        self.first = offsets[self.before]

    def select(self, number: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, number, "right") - 1
        return self.first[run] + number - self.before[run]


class Bitmap:
    """Offsets as bits, with the number of set bits before each 64."""

    def __init__(self, offsets: np.ndarray) -> None:
        bits = np.zeros(WIDTH, bool)
        bits[offsets] = True
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def select(self, number: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, number, "right") - 1
        bits = np.unpackbits(self.words[word, None].view(np.uint8), axis=1, bitorder="little")
        return word * 64 + (np.cumsum(bits, axis=1) > (number - self.before[word])[:, None]).argmax(1)


class Array:
    """Offsets one by one."""

    def __init__(self, offsets: np.ndarray) -> None:
        self.offsets = offsets.astype(np.uint16)

    def select(self, number: np.ndarray) -> np.ndarray:
        return self.offsets[number].astype(np.int64)


def container(offsets: np.ndarray) -> Runs | Bitmap | Array:
    """The smallest container for sorted offsets below 65,536."""
    sizes = {Runs: 4 * np.count_nonzero(np.diff(offsets, prepend=-2) != 1), Array: 2 * len(offsets), Bitmap: WIDTH // 8}
    return min(sizes, key=sizes.__getitem__)(offsets)


class BoundarySet:
    """Sorted offsets, each found by its number."""

    def __init__(self, offsets: np.ndarray) -> None:
        high = offsets // WIDTH
        self.before = np.flatnonzero(np.diff(high, prepend=-1))
        self.base = high[self.before] * WIDTH
        self.parts = [container(x - base) for x, base in zip(np.split(offsets, self.before[1:]), self.base)]

    def select(self, number: np.ndarray) -> np.ndarray:
        part, found = np.searchsorted(self.before, number, "right") - 1, np.empty(len(number), np.int64)
        for i in np.unique(part):
            here = part == i
            found[here] = self.base[i] + self.parts[i].select(number[here] - self.before[i])
        return found


def unit_starts(data: np.ndarray, bounds: np.ndarray, unit: str) -> np.ndarray:
    """Offsets at which a character (code point) or a line begins."""
    if unit == "char":
        return np.flatnonzero(data & 0xC0 != 0x80)
    if unit == "line":
        after = np.flatnonzero(data == ord("\n")) + 1
        return np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], after[after < len(data)]]))
    raise ValueError(f"unknown unit {unit}")


def draws(key: str | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that follow from a key."""
    digest = sha256(f"{seed}:{key or ''}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(text: Column | str, key: Column | str, unit: str = "char", seed: int = 1) -> Column:
    """A struct for each text: ``n`` units, ``form``, ``prefix_units``, ``middle_units`` and ``output``.

    ``key`` (the document's id) alone decides the cuts and the form, so a rerun gives the
    same output. ``psm`` is prefix, suffix, middle, each after its mark; ``spm`` begins with
    the suffix. ``plain`` texts stay as they are and have no cuts: a tenth of all, and
    empty texts (null too) and those that hold a mark, which could not be told from ours.
    """
    marks = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]

    @F.arrow_udf(FIELDS)
    def rearrange(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_units", pa.int64()),
                          ("middle_units", pa.int64()), ("output", pa.string())])
        for texts, keys in batches:
            rows = []
            for first, end, data, bounds in groups(texts):
                starts = unit_starts(data, bounds, unit)
                before = np.searchsorted(starts, bounds)
                n = np.diff(before)
                drawn = np.array([draws(x.as_py(), seed) for x in keys[first:end]], np.int64)
                units = np.sort(drawn[:, :2] % (n[:, None] + 1), axis=1)
                cuts = BoundarySet(np.append(starts, len(data))).select((before[:-1, None] + units).ravel()).reshape(-1, 2)
                for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
                    whole = data[low:high].tobytes()
                    if not whole or any(x in whole for x in marks) or drawn[i, 2] % 100 >= REARRANGED:
                        rows.append((int(n[i]), "plain", None, None, whole.decode()))
                        continue
                    one, two = cuts[i] - low
                    parts = [marks[0] + whole[:one], marks[1] + whole[two:], marks[2] + whole[one:two]]
                    form = "spm" if drawn[i, 3] % 100 < SUFFIX_FIRST else "psm"
                    if form == "spm":
                        parts[:2] = parts[1::-1]
                    rows.append((int(n[i]), form, int(units[i, 0]), int(units[i, 1] - units[i, 0]), b"".join(parts).decode()))
            yield pa.StructArray.from_arrays([pa.array([x[i] for x in rows], f.type) for i, f in enumerate(kind)], fields=list(kind))

    return rearrange(text, F.col(key).cast("string") if isinstance(key, str) else key.cast("string"))


def restore(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`fill_in_middle` was given, from its output and form."""
    output, form = (F.col(x) if isinstance(x, str) else x for x in (output, form))
    parts = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]))
    pick = lambda *order: F.concat(*[parts[i] for i in order])
    return F.when(form == "psm", pick(1, 3, 2)).when(form == "spm", pick(2, 3, 1)).otherwise(output)


def fill_in_middle_report(spark: SparkSession, tables: str) -> DataFrame:
    """For every document its form, the size of its parts and digests of the output and of the text rebuilt from it."""
    docs = read_table(spark, tables, "documents")
    made = docs.select("doc_id", fill_in_middle("text", "doc_id").alias("made")).select("doc_id", "made.*")
    return made.select("doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"),
                       F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore("output", "form"), 256).alias("restored_sha256"))
