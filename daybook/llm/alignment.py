"""Which tokens of two tokenizers cover the same text, and how often over a corpus.

Two tokens are linked where their bytes overlap. What an id pair's links are worth
depends on how many documents hold the pair, so every document's pairs have to meet
those of all others. They never meet as rows: a block of documents writes its
pair-document records, sorted by pair, as compressed runs, one for each part of the
first tokenizer's ids. Only a run's pairs with their numbers of documents travel to be
counted by merging the sorted runs of a part. As these are ordered by the first id, its
most frequent partner is known when its pairs have passed. The counts then go
back to each run, whose records turn them into sums for the documents of its block.

A pair takes one entry in a run, however many documents hold it, so frequent tokens
make no task larger than others. What a merge keeps in memory is bounded by the pairs
that a part of the ids can form, not by the corpus.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.llm.common import settle
from daybook.llm.textbytes import groups
from daybook.llm.words import encodes_words_alone, word_pattern
from daybook.shipping import ship_by_value
from daybook.tables import read_table

ship_by_value(__name__)

#: Parts that the first tokenizer's ids are dealt over by their remainder.
PARTS = 1 << 10
#: Sorted runs merged at once.
FAN_IN = 128
#: Words that a worker remembers, and the most characters of such a word.
REMEMBERED, LONGEST = 1 << 18, 64
#: Bytes of text in a block.
BLOCK_BYTES = 4 << 20
#: A pair's number is the first id times this plus the second id.
SECOND = 1 << 32

#: Where byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length in one compressed string; bytes of the same weight stand together."""
    table = np.stack([x.astype("<i8") for x in columns])
    return zstandard.compress(np.ascontiguousarray(table.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(data: bytes, columns: int) -> np.ndarray:
    table = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T
    return np.ascontiguousarray(table).view("<i8").reshape(columns, -1)


def rank_encoder(definition: str, found: dict[int, bytes]) -> Callable[[str], list[int]] | None:
    """A faster encoder of short texts with the same ids, if the tokenizer merges bytes in the order of its ids.

    ``found`` holds the bytes of each id. None for other tokenizers.
    """
    import tiktoken

    rules = json.loads(definition)
    model, ids = rules["model"], {token: i for i, token in found.items()}
    merged = [model["vocab"]["".join(x) if isinstance(x, list) else x.replace(" ", "")] for x in model.get("merges", ())]
    single = [ids.get(bytes([x])) for x in range(256)]
    plain = encodes_words_alone(definition) and all(x["special"] for x in rules["added_tokens"])
    in_order = None not in single and all(x < y for x, y in zip(merged, merged[1:]))
    if not plain or not in_order or model.get("dropout") or model.get("ignore_merges"):
        return None
    ranks = {found[i]: i for i in (*single, *merged)}
    return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def byte_level_tokens(definition: str) -> tuple[Callable[[list[str]], list[list[int]]], dict[int, bytes]]:
    """Encoder without special tokens, and the bytes of each id, for a byte-level tokenizer of ``tokenizers``."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    # Printable characters of Latin-1 stand for themselves, the other bytes in turn for characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in printable]
    value = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}
    found = {i: bytes(value[x] for x in token) if all(x in value for x in token) else token.encode()
             for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    short = rank_encoder(definition, found)

    def encode(texts: list[str]) -> list[list[int]]:
        rest = [x for x in texts if not short or len(x) > LONGEST]
        ids = (x.ids for x in tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [short(x) if short and len(x) <= LONGEST else next(ids) for x in texts]

    return encode, found


def piece_tokens(model: bytes) -> tuple[Callable[[list[str]], list[list[int]]], dict[int, bytes], str]:
    """Encoder of texts that begin with the added space, the bytes of each id, and white space that pieces hold inside.

    Each text is encoded after a line feed, which no longer piece may hold, so that no space is added to it.
    """
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    found = {i: bytes([int(x[3:5], 16)]) if pieces.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)}
    plain = [x.replace("▁", " ") for i, x in enumerate(names) if not pieces.is_byte(i)]
    inside = "".join(sorted({x for piece in plain for x in re.findall(r"(?<=\S)\s", piece)}))
    if " " in inside or any("\n" in x and len(x) > 1 for x in plain):
        raise ValueError("the model joins words or lines in one piece")
    lead = len(pieces.encode("\n"))
    return lambda texts: [x[lead:] for x in pieces.encode(["\n" + x for x in texts], num_threads=1)], found, inside


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and how many each list has."""
    return np.fromiter(chain.from_iterable(lists), np.int64), np.fromiter(map(len, lists), np.int64, len(lists))


def link_tokens(a: np.ndarray, end_a: np.ndarray, b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links of two token sequences over the same bytes, where each link ends, and the group of each token of both.

    Between two neighbouring ends of tokens lies one token of either side, so these stretches are the links.
    """
    ends = np.union1d(end_a, end_b)
    pairs = a[np.searchsorted(end_a, ends)] * SECOND + b[np.searchsorted(end_b, ends)]
    both = np.intersect1d(end_a, end_b, assume_unique=True)
    return pairs, ends, np.searchsorted(both, end_a), np.searchsorted(both, end_b)


class Aligner:
    """Aligned words: both tokenizers encode each word on its own, so a text's groups and links are those of its words."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.encode_a, self.bytes_a = byte_level_tokens(definition)
        self.encode_b, self.bytes_b, inside = piece_tokens(model)
        self.split = word_pattern(inside).findall if encodes_words_alone(definition) else lambda text: [text]
        self.size_a, self.size_b = (np.array([len(x.get(i, b"")) for i in range(max(x) + 1)]) for x in (self.bytes_a, self.bytes_b))
        self.name = [np.array([f"{i}{mark}" for i in range(max(len(self.size_a), len(self.size_b)))], object) for mark in ",|;"]
        self.known = {}

    def learn(self, words: list[str]) -> None:
        """Remember ``groups as text, counts, links`` of each word; None where a tokenizer changes its bytes."""
        a, b = self.encode_a(words), self.encode_b(words)
        get_a, get_b = self.bytes_a.__getitem__, self.bytes_b.__getitem__
        same = [b"".join(map(get_a, x)) == b"".join(map(get_b, y)) == w.encode() for w, x, y in zip(words, a, b)]
        self.known.update(dict.fromkeys(words))
        words = list(compress(words, same))
        if not words:
            return
        (a, n_a), (b, n_b) = (_flat(list(compress(x, same))) for x in (a, b))
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        pairs, ends, group_a, group_b = link_tokens(a, end_a, b, end_b)
        # Tokens of both sides in the order of their groups, the first side's before the second's.
        last_a, last_b = (np.diff(x, append=-1) != 0 for x in (group_a, group_b))
        stop_a, stop_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + np.append(0, stop_b)[group_a]] = np.where(last_a, self.name[1][a], self.name[0][a])
        names[np.arange(len(b)) + stop_a[group_b]] = np.where(last_b, self.name[2][b], self.name[0][b])
        names = names.tolist()
        word_a, word_b = np.cumsum(n_a), np.cumsum(n_b)
        word_link = np.searchsorted(ends, end_a[word_a - 1]) + 1
        counts = np.column_stack([n_a, n_b, np.diff(group_a[word_a - 1] + 1, prepend=0), np.diff(word_link, prepend=0)]).tobytes()
        pairs, name, link = pairs.tobytes(), 0, 0
        for i, (word, next_name, next_link) in enumerate(zip(words, (word_a + word_b).tolist(), (word_link * 8).tolist())):
            self.known[word] = "".join(names[name:next_name]), counts[32 * i:32 * i + 32], pairs[link:next_link]
            name, link = next_name, next_link

    def texts(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Groups as text and counts of each text; all linked pairs in order; text and pair number of every link."""
        parts = [self.split(" " + x) if x else [] for x in texts]
        words = set().union(*parts)
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(words - self.known.keys())
        self.learn(new)
        found = {w: self.known[w] for w in words}
        if changed := {w for w, x in found.items() if x is None}:
            parts = [x if changed.isdisjoint(x) else [] for x in parts]
            found = {w: x for w, x in found.items() if x}
        for word in new:
            if len(word) > LONGEST:
                del self.known[word]
        number, names = dict(zip(found, range(len(found)))), {w: x[0] for w, x in found.items()}
        word = np.fromiter(map(number.__getitem__, chain.from_iterable(parts)), np.int64)
        text = np.repeat(np.arange(len(parts)), list(map(len, parts)))
        counts = np.frombuffer(b"".join([x[1] for x in found.values()]), np.int64).reshape(-1, 4)
        pairs, pair = np.unique(np.frombuffer(b"".join([x[2] for x in found.values()]), np.int64), return_inverse=True)
        sums = np.stack([np.bincount(text, x[word], len(parts)) for x in counts.T]).astype(np.int64)
        size = counts[:, 3]
        many, begin = size[word], (np.cumsum(size) - size)[word]
        at = np.arange(many.sum()) + np.repeat(begin - (np.cumsum(many) - many), many)
        return ["".join(map(names.__getitem__, x))[:-1] for x in parts], sums, pairs, np.repeat(text, many), pair[at]


def runs_of_block(pairs: np.ndarray, text: np.ndarray, pair: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """``part, pairs with their number of texts, records`` for each part of a block's links.

    ``text`` and ``pair`` hold the text and the number of the pair of each link. Records
    are the text and how often it has the link, in the order of the pairs.
    """
    part = pairs // SECOND % PARTS
    order = np.argsort(part, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    width = int(text.max()) + 1 if len(text) else 1
    records, times = np.unique(place[pair] * width + text, return_counts=True)
    texts = np.bincount(records // width, minlength=len(order))
    order, texts = order[texts > 0], texts[texts > 0]  # words of texts without tokens leave pairs that no text has
    pairs = pairs[order]
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    ends = np.append(np.cumsum(texts) - texts, len(records))
    for low, high in zip(cuts, np.append(cuts[1:], len(pairs))):
        rows = slice(ends[low], ends[high])
        yield (int(pairs[low] // SECOND % PARTS), pack(np.diff(pairs[low:high], prepend=0), texts[low:high]),
               pack(records[rows] % width, times[rows]))


def link_blocks(docs: DataFrame, definition: str, model: bytes, digest: bool) -> DataFrame:
    """Rows of two kinds for each ``block``: a run for each ``part`` that occurs, and with part ``PARTS`` a row a document."""
    names = ["block", "part", "place", "doc_id", "groups", *COUNTS, "pairs", "records"]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(definition, model), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).fill_null("")
            for first, end, _, _ in groups(texts, BLOCK_BYTES):
                found, counts, *links = aligner.texts(texts[first:end].to_pylist())
                found = [sha256(x.encode()).hexdigest() if x and digest else x for x in found]
                n, rows = end - first, list(zip(*runs_of_block(*links))) or [[], [], []]
                fill = lambda x, size: pa.nulls(size, x)
                both = [pa.concat_arrays(x) for x in (
                    [pa.array(rows[0], pa.int32()), pa.array([PARTS] * n, pa.int32())],
                    [pa.array([0] * len(rows[0]), pa.int32()), pa.array(range(n), pa.int32())],
                    [fill(ids.type, len(rows[0])), ids[first:end]],
                    [fill(pa.string(), len(rows[0])), pa.array(found, pa.string())],
                    *[[fill(pa.int64(), len(rows[0])), pa.array(x)] for x in counts],
                    *[[pa.array(x, pa.binary()), fill(pa.binary(), n)] for x in rows[1:]])]
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(both[0]), pa.int64()), *both], names=names)
                block += 1

    return docs.select("doc_id", "text").mapInArrow(
        run, f"block long, part int, place int, doc_id {kind}, groups string, "
             f"{', '.join(f'{x} long' for x in COUNTS)}, pairs binary, records binary")


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of all sorted runs in order, each once with the sum of its counts."""
    if len(runs) == 1:
        return runs[0]
    rows = heapq.merge(*[zip(pair.tolist(), n.tolist()) for pair, n in runs])
    summed = [(pair, sum(n for _, n in same)) for pair, same in groupby(rows, itemgetter(0))]
    pairs, n = zip(*summed)
    return np.array(pairs, np.int64), np.array(n, np.int64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[x.to_pylist() for x in batch.columns])


def _read_run(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, n = unpack(data, 2)
    return np.cumsum(steps), n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corpus-wide pairs of each part: their number of documents, and whether no partner of the first id has more."""
    for part, rows in groupby(_rows(batches), itemgetter(0)):
        runs = []
        for _, data in rows:
            runs.append(_read_run(data))
            if len(runs) == FAN_IN:
                runs = [merge_runs(runs)]
        pairs, n = merge_runs(runs)
        first = np.flatnonzero(np.diff(pairs // SECOND, prepend=-1))
        most = np.repeat(np.maximum.reduceat(n, first), np.diff(np.append(first, len(n))))
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([pack(np.diff(pairs, prepend=0), n * 2 + (n == most))])],
                                         names=["part", "pairs"])


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of each run's pairs, in its order; a part's corpus-wide pairs come before its runs."""
    for part, block, data in _rows(batches):
        pairs, n = _read_run(data)
        if block is None:
            known, counts = pairs, n
        else:
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([part], pa.int32()),
                                              pa.array([pack(counts[np.searchsorted(known, pairs)])])], names=["block", "part", "counts"])


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of each document from the runs of its block, which come before its documents and after their counts."""
    now = None
    for batch in batches:
        block, part, place = (batch.column(i).to_pylist() for i in range(3))
        sums = []
        for i in range(len(batch)):
            if block[i] != now:
                now, best, total = block[i], np.zeros(0, np.int64), np.zeros(0, np.int64)
            if part[i] == PARTS:
                sums.append((int(best[place[i]]), int(total[place[i]])) if place[i] < len(best) else (0, 0))
                continue
            if place[i] is None:
                counts = unpack(batch.column("counts")[i].as_py(), 1)[0]
                continue
            text, times = unpack(batch.column("records")[i].as_py(), 2)
            count = np.repeat(counts, _read_run(batch.column("pairs")[i].as_py())[1])
            if (size := int(text.max()) + 1) > len(best):
                best, total = (np.pad(x, (0, size - len(x))) for x in (best, total))
            np.add.at(best, text, times * (count & 1))
            np.add.at(total, text, times * (count >> 1))
        rows = batch.filter(pa.array([x == PARTS for x in part])).select(["doc_id", "groups", *COUNTS])
        n_best, count_sum = zip(*sums) if sums else ([], [])
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())],
                                         names=[*rows.schema.names, "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, digest: bool = False) -> DataFrame:
    """How the tokens of two tokenizers cover each whole text, and how usual their links are in the corpus.

    ``byte_level_file`` is a byte-level tokenizer of the library ``tokenizers`` (ids a),
    ``piece_file`` a model of ``sentencepiece`` (ids b). As the latter puts a space before a text, so
    does the former. Returns for each row of ``docs``, whose other columns don't matter:

    * ``doc_id``;
    * ``groups``: ids that end at the same byte, as ``a1,a2|b1;a3|b2,b3`` (``digest``: its SHA-256);
    * ``n_a, n_b, n_groups, n_links``: tokens, groups, and overlapping pairs of tokens;
    * ``n_best``: links for which no partner of their a id is linked in more documents;
    * ``count_sum``: over all links, the number of documents that hold the link's id pair.

    Empty and null texts, and texts whose bytes a tokenizer changes, have no tokens: zeros and an empty ``groups``.
    """
    with open(byte_level_file, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_file, "rb") as file:
        model = file.read()
    linked = settle(link_blocks(docs, definition, model, digest))
    runs, by_part = linked.where(F.col("part") < PARTS), lambda x: x.repartition("part").sortWithinPartitions("part", "block")
    counted = settle(runs.select("part", "pairs").repartition("part").sortWithinPartitions("part")
                     .mapInArrow(_count, "part int, pairs binary"))
    asked = counted.select("part", F.lit(None).cast("long").alias("block"), "pairs").unionByName(runs.select("part", "block", "pairs"))
    answers = by_part(asked).mapInArrow(_answer, "block long, part int, counts binary")
    rows = linked.unionByName(answers, allowMissingColumns=True)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (rows.repartition("block").sortWithinPartitions("block", "part", "place")
            .mapInArrow(_sum_up, f"doc_id {kind}, groups string, {', '.join(f'{x} long' for x in [*COUNTS, 'n_best', 'count_sum'])}"))


def alignment_report(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of every document's tokens under ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``.

    Both files lie in the folder ``tokenizers``, by default the one that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(read_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                             os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    return found.select("doc_id", *COUNTS, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
