"""Token counts of whole texts, looked up word by word inside the tasks that read them.

Few words make up most of a corpus. Their token counts form a small table that every
worker gets; all other words are encoded when a worker first meets them and kept in
its own cache. No word of a text is ever shuffled: to find the frequent words, each
task sends only those that hold a fixed share of its words.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybook.llm.common import settle
from daybook.llm.textbytes import groups
from daybook.llm.words import encodes_words_alone, word_pattern
from daybook.shipping import ship_by_value
from daybook.tables import read_table

ship_by_value(__name__)

#: Share of all words that makes a word frequent. No more than its inverse can be.
FREQUENT = 1 / (1 << 16)
#: Words that a worker remembers, and the most characters of such a word.
REMEMBERED, LONGEST = 1 << 19, 64
#: Bytes of text handled together.
TEXT_BYTES = 4 << 20
#: Tokens above which a document counts as too long.
LIMIT = 1024


def frequent_words(texts: DataFrame, share: float = FREQUENT) -> DataFrame:
    """``word, n``: words (up to 64 characters) that are at least ``share`` of all words of the column ``text``.

    A word with that share of all has it in some task as well, so tasks send nothing else.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, total = word_pattern(), Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                found = words.findall(text.as_py() or "")
                total += len(found)
                seen.update(found)
                if len(seen) > 2 * REMEMBERED:  # rare words may be forgotten: what is missing here is encoded later
                    seen = Counter(dict(seen.most_common(REMEMBERED)))
        rows = [(w, n) for w, n in seen.items() if n >= total * share and len(w) <= LONGEST] + [(None, total)]
        word, n = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(n, pa.int64())], names=["word", "n"])

    counts = settle(texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    return counts.where(F.col("word").isNotNull() & (F.col("n") >= counts.where("word is null").select("n").scalar() * F.lit(share)))


class TokenCounter:
    """Number of tokens of texts: words are looked up in a fixed table, then among those encoded before."""

    def __init__(self, definition: str, table: dict[str, int]) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.encode = lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        self.split = word_pattern().findall if encodes_words_alone(definition) else lambda text: [text]
        self.table, self.cache = table, {}

    def __call__(self, texts: list[str]) -> list[int]:
        parts = [self.split(x) for x in texts]
        words = set().union(*parts)
        if len(self.cache) > REMEMBERED:
            self.cache = {}
        new = list(words - self.table.keys() - self.cache.keys())
        self.cache.update(zip(new, map(len, self.encode(new))))
        known = {w: self.table.get(w) or self.cache[w] for w in words}
        for word in new:
            if len(word) > LONGEST:
                del self.cache[word]
        return [sum(map(known.__getitem__, x)) for x in parts]


def token_counter(texts: DataFrame, tokenizer_file: str, share: float = FREQUENT) -> Callable[[Column | str], Column]:
    """A function for columns that gives the number of tokens of each whole text; a null text has none.

    ``tokenizer_file`` is a JSON file of the library ``tokenizers``. No begin or end token
    is added; strings of special tokens inside a text count as that library reads them.
    ``texts`` (column ``text``) is where frequent words are learnt. This only saves time:
    counts are the same with any table, so a count learnt earlier or elsewhere will do.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    frequent = [x["word"] for x in frequent_words(texts, share).select("word").collect()]
    table = dict(zip(frequent, TokenCounter(definition, {})(frequent)))
    shared = texts.sparkSession.sparkContext.broadcast((definition, table))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*shared.value)
        for texts in batches:
            counts = []
            for first, end, _, _ in groups(texts, TEXT_BYTES):
                counts += counter(texts[first:end].fill_null("").to_pylist())
            yield pa.array(counts, pa.int64())

    return count


def token_count_report(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document and whether it has more than 1024 tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names, unless a file is given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables, "documents")
    count = token_counter(docs, tokenizer_file)
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
