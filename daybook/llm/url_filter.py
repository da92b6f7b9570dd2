"""URL filtering: a host list held as a cascade of Bloom filters, and path rules.

The first filter encodes the listed hosts. The hosts of the corpus that it
matches by mistake go into a second filter, the listed hosts that the second
matches by mistake into a third, and so on until a level makes no mistake. The
corpus's hosts are all known, so membership is exact for every one of them, and
a lookup reads bits instead of joining with the list.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybook.llm.common import BROADCAST_BYTES, ascii_lower, settle
from daybook.tables import read_table

#: (host, path, verdict): holds for the host and all its subdomains, and for paths that start with the path.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Hosts with one of these words between dots or hyphens are listed.
LISTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
#: Bits for each key in the first filter and in the later ones.
FIRST_BITS, LATER_BITS = 10, 4


class Level(NamedTuple):
    """One Bloom filter: its words as a one-row table, its size in bits, its hashes and their seed."""

    words: DataFrame
    bits: int
    hashes: int
    seed: int


def _bit(key: Column, seed: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(bits))


def build_level(keys: DataFrame, number: int, n: int) -> Level:
    """A filter of the ``n`` strings in column ``key``, built by Spark and at most ``BROADCAST_BYTES`` large."""
    per_key = LATER_BITS if number else FIRST_BITS
    bits, hashes, seed = n * per_key + 63 & ~63, round(per_key * 0.69), 100 * number
    if bits // 8 > BROADCAST_BYTES:
        raise ValueError(f"a filter of {n} keys takes {bits // 8} bytes, over the limit of {BROADCAST_BYTES}")
    at = F.explode(F.array(*[_bit(F.col("key"), seed + i, bits) for i in range(hashes)])).alias("bit")
    found = (keys.select(at).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")))
    every = keys.sparkSession.range(bits // 64).withColumnRenamed("id", "word").join(found, "word", "left")
    row = every.agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("w"))
    return Level(settle(row.select("w.bits")), bits, hashes, seed)


def in_level(key: Column, level: Level) -> Column:
    """Whether all bits of the key are set in one filter."""
    words = level.words.scalar()
    spots = [_bit(key, level.seed + i, level.bits) for i in range(level.hashes)]
    return reduce(Column.__and__, [
        F.getbit(F.get(words, F.shiftright(at, 6).cast("int")), at.bitwiseAND(F.lit(63)).cast("int")) == 1
        for at in spots])


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell exactly which strings of ``universe`` are in ``listed``.

    Both tables have one string column ``key``; nulls and repeats don't count. Listed
    keys outside the universe are left out, as no lookup asks for them.
    """
    inside = universe.where("key is not null").distinct().join(listed.select("key").distinct(), "key", "left_semi")
    outside = universe.where("key is not null").distinct().join(listed.select("key").distinct(), "key", "left_anti")
    encode, other = settle(inside), settle(outside)
    levels = []
    while n := encode.count():
        levels.append(build_level(encode, len(levels), n))
        encode, other = settle(other.where(in_level(F.col("key"), levels[-1]))), encode
    return levels


def is_listed(key: Column, cascade: list[Level]) -> Column:
    """Exact membership for keys of the universe: the first level without the key decides. False for null."""
    found = F.lit(len(cascade) % 2 == 1)
    for number in reversed(range(len(cascade))):
        found = F.when(in_level(key, cascade[number]), found).otherwise(F.lit(number % 2 == 1))
    return F.coalesce(key.isNotNull() & found, F.lit(False))


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for a null url or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in ordered]
    return F.coalesce(*fits)


def listed_hosts(hosts: DataFrame, words=LISTED_WORDS) -> DataFrame:
    """The hosts in column ``key`` that have one of the words between dots or hyphens."""
    return hosts.where(F.col("key").rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)"))


def judge_urls(pages: DataFrame, listed: DataFrame | None = None, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page.

    A fitting rule decides; without one, a url is blocked if its host is in
    ``listed`` (column ``key``; by default the hosts named by ``LISTED_WORDS``).
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = settle(parts.select(F.col("host").alias("key")).distinct())
    cascade = build_cascade(listed_hosts(hosts) if listed is None else listed, hosts)
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    by_list = F.when(is_listed(F.col("host"), cascade), "block").otherwise("allow")
    return (parts.withColumn("found", rule)
            .select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_list).alias("verdict")))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return judge_urls(read_table(spark, tables, "pages"))
