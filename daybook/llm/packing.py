"""Packing documents into training sequences of a fixed length.

Only the histogram of piece lengths decides how to pack. Patterns of a few
lengths that fill a sequence are fitted to it by non-negative least squares,
their repeat counts rounded down, and what is left is packed best-fit in patterns
of its own. Pieces then find their place by their rank among pieces of equal
length, so no task sees more than its share of them.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from daybook.llm.common import settle, text_key
from daybook.llm.textbytes import groups
from daybook.shipping import ship_by_value
from daybook.tables import read_table

ship_by_value(__name__)

#: Tokens in a sequence, and the id that ends every document.
SEQUENCE, END_ID = 4096, 1
#: Words whose ids a worker remembers.
REMEMBERED = 1 << 19
#: Bytes of text tokenized together.
TEXT_BYTES = 4 << 20
#: Marks after a word are tokens of their own; set apart, they leave fewer distinct words. Special tokens may end in a bracket.
WORD_END = r"([a-zß-öø-ÿ])([!-&(-/:-=?@\\^_`~]+)(\s|$)"
#: Words of these letters alone need no normalising, whatever the tokenizer's rules are for other text.
LETTERS = "".join(map(chr, (*range(0x61, 0x7B), *range(0xDF, 0xF7), *range(0xF8, 0x100))))
LETTERS_ONLY = re.compile(f"[{LETTERS}]{{1,64}}")
#: Rank groups for each length, so that a very common length is ranked in many tasks.
RANK_GROUPS = 64


def letter_encoder(tokenizer, definition: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]] | None:
    """A faster encoder of words made of ``LETTERS``: all ids in a row, and where each word's end.

    A space after each word stands for the tokenizer's end-of-word mark; it joins the
    last letter before any other bytes are merged. None if the tokenizer doesn't mark
    the ends of words, merges in another order than that of its ids, or changes or cuts such words.
    """
    import tiktoken

    model = json.loads(definition)["model"]
    vocab, end = model["vocab"], model.get("end_of_word_suffix")
    if not end or any(model.get(x) for x in ("dropout", "ignore_merges", "continuing_subword_prefix")):
        return None
    # Bytes that aren't printable in Latin-1 stand in turn for characters from 256 on.
    hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    value = {256 + i: x for i, x in enumerate(hidden)}
    shown = {x: chr(i) for i, x in value.items()}
    text = "".join(shown.get(x, chr(x)) for x in LETTERS.encode())
    normal = tokenizer.normalizer.normalize_str(LETTERS) if tokenizer.normalizer else LETTERS
    if not tokenizer.pre_tokenizer or [x for x, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)] != [text]:
        return None
    merged = [vocab["".join(x) if isinstance(x, list) else x.replace(" ", "")] for x in model["merges"]]
    single = [vocab.get(shown.get(x, chr(x)) + mark, len(vocab)) for x in range(256) for mark in ("", end)]
    if any(x >= y for x, y in zip([max(single), *merged], merged)):
        return None
    ranks = {(x.removesuffix(end) + " " * x.endswith(end)).translate(value).encode("latin-1"): i for x, i in vocab.items()}
    last = np.zeros(max(vocab.values()) + 1, bool)
    last[[i for x, i in ranks.items() if x.endswith(b" ")]] = True
    encode = tiktoken.Encoding("letters", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_to_numpy

    def run(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = encode(" ".join([*words, ""]))
        return ids, np.flatnonzero(last[ids]) + 1

    return run


class WordTokenizer:
    """Token ids of texts by a tokenizer that never joins words across white space and ignores ASCII case.

    Each distinct word is encoded once and its ids are looked up afterwards. New
    words are encoded as one text, with a mark between them that tells them apart.
    """

    MARK = "\x01"

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self.encode = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        [self.mark] = self.encode([self.MARK])[0]
        self.encode_letters = letter_encoder(tokenizer, definition)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode words and remember their ids."""
        if self.encode_letters:
            plain = list(filter(LETTERS_ONLY.fullmatch, words))
            if plain:
                self.add(plain, *self.encode_letters(plain))
            words = [w for w in words if w not in self.known]
        if not words:
            return
        ids = np.array(self.encode([f" {self.MARK} ".join(words)])[0], np.uint32)
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) == len(words) - 1:
            ids, ends = np.delete(ids, marks), np.append(marks - np.arange(len(marks)), len(ids) - len(marks))
        else:  # a word has the mark itself
            each = self.encode(words)
            ids, ends = np.array([i for x in each for i in x], np.uint32), np.cumsum([len(x) for x in each])
        self.add(words, ids, ends)

    def add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        """Add words to the end of the table of ids."""
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.bounds = np.concatenate([self.bounds, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin (one more bound than texts)."""
        parts = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), WORD_END, r"\1 \2\3"))
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.forget()
        if new := [w for w in words if w not in self.known]:
            self.learn(new)
        word = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        starts, count = self.bounds[word], self.bounds[word + 1] - self.bounds[word]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], count)]
        return ids, ends[parts.offsets.to_numpy() - parts.offsets[0].as_py()]


def cut_pieces(docs: DataFrame, definition: str, length: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """The pieces of each document: ``doc_id, version, piece, start, length, ids_crc32, ids``.

    A document is its token ids and the end id; a null text has the end id alone.
    Only documents longer than ``length`` are cut. ``ids`` holds little-endian
    32-bit ids. ``definition`` is the JSON text of a word-level tokenizer file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        for batch in batches:
            texts = batch.column(2).fill_null("")
            for first, end, _, _ in groups(texts, TEXT_BYTES):
                ids, bounds = tokenizer.tokens(texts[first:end])
                rows = []
                for row, (low, high) in enumerate(zip(bounds[:-1], bounds[1:]), first):
                    whole = np.append(ids[low:high], np.uint32(end_id)).astype("<u4")
                    for piece, at in enumerate(range(0, len(whole), length)):
                        part = whole[at:at + length].tobytes()
                        rows.append((row, piece, at, len(part) // 4, zlib.crc32(part), part))
                row, *rest = zip(*rows)
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row),
                     *[pa.array(x, t) for x, t in zip(rest, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]],
                    names=["doc_id", "version", "piece", "start", "length", "ids_crc32", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(F.col("text")), "text").mapInArrow(
        run, f"doc_id {kind}, version long, piece int, start long, length long, ids_crc32 long, ids binary")


def candidate_patterns(counts: np.ndarray, common: int = 24) -> np.ndarray:
    """Rows of up to three lengths (0: none) that fill a sequence exactly, from lengths that occur."""
    full = len(counts) - 1
    there = np.flatnonzero(counts)
    third = np.concatenate([[0], np.argsort(-counts, kind="stable")[:common]])
    a, c = (x.ravel() for x in np.meshgrid(there, third))
    b = full - a - c
    fits = (b >= 0) & (a >= b) & ((counts[np.maximum(b, 0)] > 0) | (b == 0)) & ((c == 0) | (counts[c] > 0))
    return np.unique(np.sort(np.column_stack([a, b, c])[fits], axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative repeat counts whose summed lengths are nearest to the histogram in the least-squares sense.

    Accelerated projected gradient descent; the step follows from the largest row and column sums.
    """
    n = len(counts)
    used = patterns > 0
    total = lambda x: np.bincount(patterns[used], np.broadcast_to(x[:, None], patterns.shape)[used], n)
    step = 1 / (3 * max(1.0, total(np.ones(len(patterns))).max()))
    x = y = np.zeros(len(patterns))
    for k in range(rounds):
        miss = total(y) - counts
        miss[0] = 0
        new = np.maximum(y - step * miss[patterns].sum(1), 0)
        x, y = new, new + k / (k + 3) * (new - x)
    return x


def pack_lengths(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns that together hold every piece: ``repeats, [(length, how many), ...]``.

    ``counts[i]`` pieces have the length ``i``; the last index is the length of a sequence.
    """
    left, packed = counts.astype(np.int64).copy(), []

    def take(repeats: int, lengths: dict[int, int]) -> None:
        for length, many in lengths.items():
            left[length] -= repeats * many
        packed.append((repeats, sorted(lengths.items(), reverse=True)))

    if left[-1]:
        take(int(left[-1]), {len(left) - 1: 1})
    patterns = candidate_patterns(left)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
        for i in np.flatnonzero(repeats):
            lengths = {int(x): int((patterns[i] == x).sum()) for x in patterns[i] if x}
            if (n := min(int(repeats[i]), *(int(left[x]) // many for x, many in lengths.items()))) > 0:
                take(n, lengths)
    while (there := np.flatnonzero(left)).size:
        space, lengths, end = len(left) - 1, {}, there.size
        while end := min(end, int(np.searchsorted(there, space, "right"))):
            length = int(there[end - 1])
            lengths[length] = min(space // length, int(left[length]))
            space -= lengths[length] * length
            end -= 1
        take(min(int(left[x]) // many for x, many in lengths.items()), lengths)
    return packed


def _slots(packed: list[tuple[int, list[tuple[int, int]]]], full: int) -> list[np.ndarray]:
    """For each run of ranks of one length: first key (length and rank), pieces a sequence, first sequence, first offset."""
    rank, rows, sequence = np.zeros(full + 1, np.int64), [], 0
    for repeats, lengths in packed:
        offset = 0
        for length, many in lengths:
            rows.append(((length << 48) + rank[length], many, sequence, offset))
            rank[length] += repeats * many
            offset += many * length
        sequence += repeats
    return [np.array(x, np.int64) for x in zip(*sorted(rows))]


def place_pieces(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``length`` tokens without gaps."""
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS))
    grouped = pieces.withColumn("_group", group)
    sizes = settle(grouped.groupBy("length", "_group").agg(F.count("*").alias("n")))
    counts = np.zeros(length + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    before = Window.partitionBy("length").orderBy("_group")
    firsts = sizes.select("length", "_group", (F.sum("n").over(before) - F.col("n")).alias("_before"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "version", "piece")
    ranked = (grouped.withColumn("_rank", F.row_number().over(order) - 1).join(firsts, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    if not counts.any():
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    key, many, sequence, offset = _slots(pack_lengths(counts), length)

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = (size.to_numpy() << 48) + rank.to_numpy()
        slot = np.searchsorted(key, at, "right") - 1
        nth = at - key[slot]
        return pd.DataFrame({"sequence_id": sequence[slot] + nth // many[slot],
                             "offset": offset[slot] + nth % many[slot] * size.to_numpy()})

    placed = ranked.withColumn("_at", place("length", "_rank"))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, keep_ids: bool = True) -> DataFrame:
    """Pack documents; see :func:`cut_pieces` and :func:`place_pieces`. ``keep_ids`` keeps the token ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    pieces = cut_pieces(docs, definition, length)
    return place_pieces(settle(pieces if keep_ids else pieces.drop("ids")), length)


def packing_report(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of every document with a checksum of its ids and its place in a sequence.

    The tokenizer is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names, unless a file is given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, tables, "documents"), tokenizer_file, keep_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
