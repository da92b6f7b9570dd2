"""Quality filter: how surprising a text is to a language model of trusted text.

The model is an interpolated Kneser-Ney model of word n-grams with three discounts.
Texts fall into two halves, and each is scored by the model of the other half's
trusted texts, so that no text meets its own n-grams. Every n-gram gets a weight:
what its presence adds to the logarithm of a text's probability. A text's perplexity
is judged by the quantiles of the trusted texts in its language.

N-grams outweigh their texts many times. So they are handled in parts, one after the
other, by the word in the middle of three: a part has all that its weights depend on,
except for the counts of single words. Scratch space holds the n-grams of one part.
They travel as packed arrays, dealt by their hashes, so that no word gathers in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.llm.common import BROADCAST_BYTES, scratch_table, settle, text_key
from daybook.llm.textbytes import Hashes, byte_class, groups
from daybook.shipping import ship_by_value
from daybook.tables import read_table

ship_by_value(__name__)

#: Documents stay between these quantiles of their language's trusted texts.
QUANTILES = (0.002, 0.998)
#: Words are runs of letters, digits and bytes beyond ASCII, or runs of other marks; case counts.
KINDS = (byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
         + 2 * byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))).astype(np.uint8)
#: Stand before and after the words of a text. The lowest bit of each word tells the half.
START, END = 2, 4
#: Bits by which a word is rotated for each word after it in an n-gram.
TURN = 21
#: Tells two words before a third from the same two words at the end of three.
BEFORE = np.uint64(0xD6E8FEB86659FD93)
#: Most parts, and the bytes of text from which another part is worth its pass over the texts.
PARTS, PART_BYTES = 12, 8 << 20
#: Packed arrays are dealt by the first seven bits of their keys.
BUCKETS = 128
#: Most places and texts that are packed together.
PLACES, TEXTS = 1 << 20, 1 << 16
#: Most sums of texts that a task holds.
SUMS = 1 << 23
PACKED = "bucket int, kind int, block long, keys binary, data binary"


def _turned(word: np.ndarray, times: int = 1) -> np.ndarray:
    return word << np.uint64(TURN * times) | word >> np.uint64(64 - TURN * times)


def _trigrams(data: np.ndarray, bounds: np.ndarray, half: np.ndarray, part: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word of the part, and start and end of a text, with the words around it, as rows; and their text's number."""
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = KINDS[data]
    new = kind[1:] != kind[:-1]
    new[bounds] = True
    edges = np.flatnonzero(new)
    word = kind[edges[:-1] + 1] > 0
    starts, ends = edges[:-1][word], edges[1:][word]
    words = Hashes(data).of(starts, ends)
    at = np.flatnonzero(_in_part(words, part, parts))
    edges = np.searchsorted(starts, bounds)
    some = np.flatnonzero(np.diff(edges))
    first, last = edges[some], edges[some + 1] - 1
    text = np.searchsorted(edges, at, "right") - 1
    found = np.stack([words[at - 1], words[at], words[(at + 1) % max(1, len(words))]])
    found[0, at == edges[text]] = START
    found[2, at == edges[text + 1] - 1] = END
    if part == 0:  # has the starts and ends of texts
        mark = np.ones(len(some), np.uint64)
        found = np.concatenate([found, [START * mark, START * mark, words[first]], [words[last], END * mark, END * mark]], 1)
        text = np.concatenate([text, some, some])
    return found & np.uint64(2**64 - 2) | half[text].astype(np.uint64), text


def _in_part(word: np.ndarray, part: int, parts: int) -> np.ndarray:
    return (word.astype(np.uint32) >> np.uint32(8)) * np.uint32(parts) >> np.uint32(24) == part


def _blocks(batches: Iterator[pa.RecordBatch], other: int, part: int, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Versions of texts, their words with those around them, and each one's text; of the texts' half or the other."""
    versions, words, texts, n_texts, n_places = [], [], [], 0, 0
    for batch in (batch.slice(i, TEXTS) for batch in batches for i in range(0, len(batch), TEXTS)):
        version = batch.column(1).to_numpy()
        for first, end, data, bounds in groups(batch.column(0)):
            if versions and (n_texts + end - first > TEXTS or n_places > PLACES):
                yield np.concatenate(versions), np.concatenate(words, 1), np.concatenate(texts)
                versions, words, texts, n_texts, n_places = [], [], [], 0, 0
            found, text = _trigrams(data, bounds, version[first:end] & 1 ^ other, part, parts)
            versions.append(version[first:end])
            words.append(found)
            texts.append(text + n_texts)
            n_texts, n_places = n_texts + end - first, n_places + len(text)
    if versions:
        yield np.concatenate(versions), np.concatenate(words, 1), np.concatenate(texts)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [[]] * 5, types)],
                                      names=["bucket", "kind", "block", "keys", "data"])


def _bucket(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(57)).astype(np.uint8)


def _deal(keys: np.ndarray, *columns: np.ndarray, by: np.ndarray | None = None, kind: int = 0, block: int = 0) -> list[tuple]:
    """Packed rows, each with the keys of one bucket in their order; buckets follow from the keys or from ``by``."""
    bucket = _bucket(keys if by is None else by)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
    keys, columns = keys[order], [x[order].view(np.uint64) for x in columns]
    return [(i, kind, block, keys[a:b].tobytes(), b"".join(x[a:b].tobytes() for x in columns))
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]


def _join(rows: list[tuple], n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and columns of packed rows."""
    keys = [np.frombuffer(r[3], np.uint64) for r in rows]
    data = [np.frombuffer(r[4], np.uint64).reshape(n_columns, -1) for r in rows]
    return np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros((n_columns, 0), np.uint64), *data], 1)


def _by_bucket(rows: DataFrame, work: Callable[[int, Iterator[tuple]], list[tuple]], gathered: bool = False) -> DataFrame:
    """Packed rows that ``work`` makes of each bucket's rows, which come in the order of their kinds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*[x.to_pylist() for x in batch.columns]))
        for bucket, own in groupby(each, lambda r: r[0]):
            yield _rows(work(bucket, own))

    return (rows if gathered else rows.repartition("bucket").sortWithinPartitions("bucket", "kind")).mapInArrow(run, PACKED)


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = reduce(np.logical_or, [x[1:] != x[:-1] for x in columns])
    return np.flatnonzero(new)


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, firsts) if len(firsts) else values[:0]


def count_trigrams(trusted: DataFrame, part: int, parts: int) -> DataFrame:
    """How often three words follow each other in the texts of a half: one packed row for each bucket of their last two words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (a, b, c), _ in _blocks(batches, 0, part, parts):
            pair = _turned(b) ^ c
            _, at, n = np.unique(_turned(a, 2) ^ pair, return_index=True, return_counts=True)
            some = b[at] & np.uint64(2**64 - 2) != END
            at, n = at[some], n[some]
            yield _rows(_deal(a[at], b[at], c[at], n, by=pair[at]))

    def merge(bucket: int, rows: Iterator[tuple]) -> list[tuple]:
        a, (b, c, n) = _join(list(rows), 3)
        pair = _turned(b) ^ c
        order = np.lexsort((a, pair))
        pair, a, b, c, n = (x[order] for x in (pair, a, b, c, n))
        at = _firsts(pair, a)
        return [(bucket, 0, bucket, a[at].tobytes(), b"".join(x.tobytes() for x in (b[at], c[at], _sums(n, at))))]

    return _by_bucket(trusted.select("text", text_key(F.col("text"))).mapInArrow(count, PACKED), merge)


def _counts_of_counts(n: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(n, 5).astype(np.int64), minlength=6)[1:5]


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken from counts of one, two and more, estimated from the counts of counts."""
    n1, n2, n3, n4 = (max(int(x), 1) for x in counts)
    y = n1 / (n1 + 2 * n2)
    return np.array([min(max(i - (i + 1) * y * b / a, 0.1), i - 0.1) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))])


def _taken(n: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(n, 3).astype(np.int64) - 1]


class Words:
    """Counts of single words, packed by word, and what holds for the whole model.

    The columns are the different pairs that a word precedes, what the discounts take
    from their counts, and how many different words stand before it.
    """

    def __init__(self, trusted: DataFrame, parts: int) -> None:
        def count(bucket: int, rows: Iterator[tuple]) -> list[tuple]:
            _, (b, c, n) = _join(list(rows), 3)
            at = _firsts(b, c)
            before = np.diff(np.append(at, len(b)))
            order = np.argsort(b[at], kind="stable")
            first, size = b[at][order], before[order]
            starts = _firsts(first)
            each = [_sums(x.astype(np.int64), starts) for x in (size, size == 1, size == 2, size > 2)]
            last, times = np.unique(c[at], return_counts=True)
            whole = np.concatenate([_counts_of_counts(n), _counts_of_counts(before)])
            return [*_deal(first[starts], *each), *_deal(last, times, kind=1), (0, 2, 0, b"", whole.tobytes())]

        def merge(bucket: int, rows: Iterator[tuple]) -> list[tuple]:
            rows, found = list(rows), []
            for kind, width in ((0, 4), (1, 1)):
                keys, columns = _join([r for r in rows if r[1] == kind], width)
                order = np.argsort(keys, kind="stable")
                at = _firsts(keys[order])
                found += _deal(keys[order][at], *[_sums(x[order], at) for x in columns], kind=kind)
            return found + [r for r in rows if r[1] == 2]

        passes = max(1, parts // 2)
        counted = [settle(_by_bucket(_by_bucket(count_trigrams(trusted, i, passes), count, gathered=True), merge)) for i in range(passes)]
        every = reduce(DataFrame.unionByName, counted)
        whole = sum((np.frombuffer(r.data, np.int64) for r in every.where("kind = 2").select("data").toLocalIterator()), np.zeros(8, np.int64))
        self.three, self.two = _discounts(whole[:4]), _discounts(whole[4:])
        two = self.two

        def finish(bucket: int, rows: Iterator[tuple]) -> list[tuple]:
            rows = list(rows)
            words, (total, *sizes) = _join([r for r in rows if r[1] == 0], 4)
            ends, (times,) = _join([r for r in rows if r[1] == 1], 1)
            keys, at = np.unique(np.concatenate([words, ends]), return_inverse=True)
            columns = np.zeros((3, len(keys)))
            columns[0, at[:len(words)]] = total
            columns[1, at[:len(words)]] = sum(d * x for d, x in zip(two, sizes))
            np.add.at(columns[2], at[len(words):], times.astype(float))
            n = columns[2][columns[2] > 0].astype(np.int64)
            half = (keys[columns[2] > 0] & np.uint64(1)).astype(np.int64)
            whole = np.stack([np.bincount(half[n == i], minlength=2) for i in (1, 2, 3, 4)]
                             + [np.bincount(half, minlength=2), np.bincount(half, n, 2).astype(np.int64)])
            return _deal(keys, *columns) + [(bucket, 1, 0, b"", whole.tobytes())]

        self.rows = settle(_by_bucket(every.where("kind < 2"), finish))
        whole = sum((np.frombuffer(r.data, np.int64).reshape(6, 2) for r in self.rows.where("kind = 1").select("data").toLocalIterator()),
                    np.zeros((6, 2), np.int64))
        self.rows = self.rows.where("kind = 0")
        self.one = _discounts(whole[:4].sum(1))
        self.total = whole[5]
        self.taken = self.one[0] * whole[0] + self.one[1] * whole[1] + self.one[2] * (whole[4] - whole[0] - whole[1])
        self.unseen = 1 / (whole[4].sum() + 1)

    def single(self) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """A function for the probability of words, and of what it is without their own counts."""
        one, total, taken, unseen = self.one, np.maximum(self.total, 1), self.taken, self.unseen

        def probability(word: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            half = (word & np.uint64(1)).astype(np.int64)
            left = (taken / total * unseen)[half]
            return np.where(before > 0, (before - _taken(np.maximum(before, 1), one)) / total[half], 0) + left, left

        return probability


@contextmanager
def train(trusted: DataFrame, words: Words, part: int, parts: int) -> Iterator[DataFrame]:
    """The logarithms that n-grams of one to three words add to the score of a text, packed by n-gram.

    An n-gram adds what its last word gains over the shorter n-gram, and the share that
    it leaves to shorter ones as a context.
    """
    single, two, three = words.single(), words.two, words.three

    def ask(bucket: int, rows: Iterator[tuple]) -> list[tuple]:
        _, (b, c, n) = _join(list(rows), 3)
        return _deal(np.unique(np.concatenate([b, c])), kind=1, block=bucket)

    def answer(bucket: int, rows: Iterator[tuple]) -> list[tuple]:
        rows = list(rows)
        keys, columns = _join([r for r in rows if r[1] == 0], 3)
        order = np.argsort(keys)
        keys, columns = keys[order], columns[:, order]
        found = []
        for r in rows:
            if r[1] == 1:
                at = np.searchsorted(keys, np.frombuffer(r[3], np.uint64))
                found.append((r[2], 1, 0, r[3], columns[:, at].tobytes()))
        own = _in_part(keys, part, parts)
        keys, (total, taken, before) = keys[own], columns[:, own].view(np.float64)
        p, left = single(keys, before)
        weight = np.log(p / left) + np.log(np.where(total > 0, taken, 1) / np.where(total > 0, total, 1))
        return [*found, *_deal(keys, weight, kind=2)]

    def weigh_pairs(bucket: int, rows: Iterator[tuple]) -> list[tuple]:
        rows = list(rows)
        a, (b, c, n) = _join([r for r in rows if r[1] == 0], 3)
        pair = _turned(b) ^ c
        keys, columns = _join([r for r in rows if r[1] == 1], 3)
        order = np.argsort(keys)
        keys, (total, taken, before) = keys[order], columns[:, order].view(np.float64)
        at = _firsts(pair)
        size = np.diff(np.append(at, len(pair)))
        first, last = np.searchsorted(keys, b[at]), np.searchsorted(keys, c[at])
        left = taken[first] / total[first] * single(c[at], before[last])[0]
        p = (size - _taken(size, two)) / total[first] + left
        return [*_deal(_turned(a) ^ b, _turned(a, 2) ^ pair, n, np.repeat(p, size)), *_deal(pair[at], np.log(p / left), kind=1),
                *[(r[0], 1, *r[2:]) for r in rows if r[1] == 2]]

    def weigh_trigrams(bucket: int, rows: Iterator[tuple]) -> list[tuple]:
        rows = list(rows)
        context, columns = _join([r for r in rows if r[1] == 0], 3)
        order = np.argsort(context)
        context, (gram, n, lower) = context[order], columns[:, order]
        at = _firsts(context)
        size = np.diff(np.append(at, len(context)))
        taken = _taken(n, three)
        total, taken_all = _sums(n.astype(float), at), _sums(taken, at)
        left = np.repeat(taken_all / total, size) * lower.view(np.float64)
        p = (n - taken) / np.repeat(total, size) + left
        return [*_deal(gram, np.log(p / left), kind=1), *_deal(context[at] ^ BEFORE, np.log(taken_all / total), kind=1),
                *[r for r in rows if r[1] == 1]]

    with ExitStack() as kept:
        with ExitStack() as lower:
            with scratch_table(count_trigrams(trusted, part, parts)) as counted:
                answers = _by_bucket(words.rows.unionByName(_by_bucket(counted, ask, gathered=True)), answer)
                pairs = lower.enter_context(scratch_table(_by_bucket(counted.unionByName(answers), weigh_pairs)))
            weights = kept.enter_context(scratch_table(_by_bucket(pairs, weigh_trigrams)))
        yield weights


def text_grams(docs: DataFrame, part: int, parts: int) -> DataFrame:
    """The n-grams of texts, numbered as in the other half's model and packed with the texts they are in.

    Rows of kind 3 have the versions of a block of texts, and how many words and ends of texts the part has.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, BUCKETS, dtype=np.uint64) << np.uint64(57)
        for i, (version, (a, b, c), text) in enumerate(_blocks(batches, 1, part, parts)):
            block = TaskContext.get().partitionId() << 32 | i
            pair = _turned(b) ^ c
            gram = np.concatenate([_turned(a, 2) ^ pair, pair, _turned(a) ^ b ^ BEFORE, b])
            order = np.argsort(gram)
            gram, of = gram[order], np.tile(text.astype(np.uint16), 4)[order]
            size = np.bincount(text[b & np.uint64(2**64 - 2) != START], minlength=len(version))
            rows = [(block % BUCKETS, 3, block, version.tobytes(), size.tobytes())]
            bounds = [0, *np.searchsorted(gram, edges), len(gram)]
            for bucket, (x, y) in enumerate(zip(bounds, bounds[1:])):
                if x < y:
                    new = np.append(True, gram[x + 1:y] != gram[x:y - 1])
                    rows.append((bucket, 2, block, gram[x:y][new].tobytes(), of[x:y].tobytes() + np.packbits(new).tobytes()))
            yield _rows(rows)

    return docs.select("text", text_key(F.col("text"))).mapInArrow(count, PACKED)


def score(docs: DataFrame, weights: DataFrame, part: int, parts: int) -> DataFrame:
    """``version, n, score``: words of the part in each text, and the sum of its n-grams' weights."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        each = (row for batch in batches for row in zip(*[x.to_pylist() for x in batch.columns]))
        for _, own in groupby(each, lambda r: r[0]):
            keys = None
            model = []
            for row in own:
                _, kind, block, asked, data = row
                if kind == 1:
                    model.append(row)
                elif kind == 3:
                    yield _rows([row])
                else:
                    if keys is None:
                        keys, (weight,) = _join(model, 1)
                        order = np.argsort(keys)
                        keys, weight = np.append(keys[order], np.uint64(0)), np.append(weight.view(np.float64)[order], 0.0)
                    asked, n = np.frombuffer(asked, np.uint64), len(data) * 8 // 17
                    at = np.searchsorted(keys[:-1], asked)
                    found = np.where(keys[at] == asked, weight[at], 0.0)
                    new = np.unpackbits(np.frombuffer(data, np.uint8, offset=2 * n), count=n)
                    more = np.bincount(np.frombuffer(data, np.uint16, n), np.repeat(found, np.diff(np.append(np.flatnonzero(new), n))))
                    old = sums.get(block, more[:0])
                    longer, shorter = (more, old) if len(more) > len(old) else (old, more)
                    longer[:len(shorter)] += shorter
                    sums[block] = longer
            if sum(map(len, sums.values())) > SUMS:
                yield _rows([(0, 2, block, b"", x.tobytes()) for block, x in sums.items()])
                sums = {}
        yield _rows([(0, 2, block, b"", x.tobytes()) for block, x in sums.items()])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*[x.to_pylist() for x in batch.columns]))
        for _, own in groupby(each, lambda r: r[2]):
            own = list(own)
            version, n = (np.frombuffer(x, np.int64) for x in own[-1][3:])
            total = np.zeros(len(version))
            for row in own[:-1]:
                x = np.frombuffer(row[4])
                total[:len(x)] += x
            yield pa.RecordBatch.from_arrays([pa.array(x[n > 0]) for x in (version, n, total)], names=["version", "n", "score"])

    found = (weights.unionByName(text_grams(docs, part, parts)).repartition("bucket").sortWithinPartitions("bucket", "kind")
             .mapInArrow(look_up, PACKED))
    return found.repartition("block").sortWithinPartitions("block", "kind").mapInArrow(add_up, "version long, n long, score double")


def perplexity(docs: DataFrame, trusted: DataFrame, parts: int) -> DataFrame:
    """``version, perplexity`` for each different text that has words and a model to score it."""
    words = Words(trusted, parts)
    scores = []
    for part in range(parts):
        with train(trusted, words, part, parts) as weights:
            scores.append(settle(score(docs, weights, part, parts)))
    rest = [float(np.log(d / n * words.unseen)) if n else None for d, n in zip(words.taken, words.total)]
    whole = F.when(F.col("version").bitwiseAND(F.lit(1)) == 1, F.lit(rest[0])).otherwise(F.lit(rest[1])).cast("double")
    return (reduce(DataFrame.unionByName, scores).groupBy("version").agg(F.exp(-F.sum("score") / F.sum("n") - F.first(whole)).alias("perplexity"))
            .where("perplexity IS NOT NULL"))


def trusted_texts(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The texts to learn from. They are read many times, so a join that has to move them is done once."""
    ids = settle(trusted_ids.select("doc_id").distinct())
    if ids.count() * 8 <= BROADCAST_BYTES:
        return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    return settle(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantiles=QUANTILES, parts: int | None = None) -> DataFrame:
    """``doc_id, lang, perplexity, keep`` for each document, with a model of those in ``trusted_ids``.

    Documents stay if their perplexity lies between the quantiles of the trusted ones
    in their language, or if there is nothing to judge them by: a text without words, or
    a language without trusted text. The number of ``parts`` changes the scratch space, not the result.
    """
    if parts is None:
        parts = min(PARTS, 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)
    scores = settle(perplexity(docs, trusted_texts(docs, trusted_ids), parts))
    rated = (docs.select("doc_id", text_key(F.col("text")).alias("version"), "lang").distinct().join(scores, "version", "left")
             .select("doc_id", F.coalesce("lang", F.lit("")).alias("language"), "lang", "perplexity"))
    limits = (rated.join(trusted_ids.select("doc_id").distinct(), "doc_id", "left_semi").groupBy("language")
              .agg(F.percentile_approx("perplexity", list(quantiles), 10000).alias("limits")))
    inside = F.col("perplexity").between(F.col("limits")[0], F.col("limits")[1])
    return (rated.join(limits, "language", "left")
            .select("doc_id", "lang", "perplexity", F.coalesce(inside, F.lit(True)).alias("keep")))


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Perplexity and decision for every document; documents labelled as good are trusted."""
    labels = read_table(spark, tables, "labels")
    return judge_quality(read_table(spark, tables, "documents"), labels.where("quality = 1"))
