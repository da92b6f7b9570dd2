"""Corpus jobs on random small tables against plain Python, and on tables without rows."""

import hashlib
import math
import os
import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.llm import (
    alignment, contamination, conversations, fill_in_middle, fingerprint, line_dedup, near_dedup, packing, quality,
    repeats, token_counts, toxicity, url_filter,
)
from daybook.llm.common import text_key

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string", "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string", "conversations": "conv_id long, turn long, role string, text string",
}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write(spark, folder, **tables):
    """Write rows as tables; the tables that are not named have no rows."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows_by_id(df, *columns):
    rows = df.collect()
    found = {r[0]: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def texts():
    """Invented texts of few different words and lines, so that much repeats in other case, spacing and order."""
    rng = random.Random(11)
    words = ["one", "Two", "three", "É4", "it's", "five-six", "7", "\u00a0", "x\x1cy", "日本"]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 14))) for _ in range(40)]
    change = [str, str.upper, lambda x: f" \t{x}\r", lambda x: f"{x}\x0b", lambda x: f"\x1c{x}"]
    found = {i: "\n".join(rng.choice(change)(rng.choice(lines)) for _ in range(rng.randint(0, 9))) for i in range(1, 120)}
    return found | {200: None, 201: "", 202: "\n\n", 203: found[7], 204: found[7] + "!"}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    rng = random.Random(12)
    parts = [re.split(r"\s+", t) for t in texts.values() if t]
    items = [" ".join(p[a:a + rng.choice((4, 10, 12, 25))]) for p in rng.choices(parts, k=25) for a in [rng.randrange(len(p))]]
    return write(spark, str(tmp_path_factory.mktemp("corpus")), documents=[(i, t, "en", "s", 1) for i, t in texts.items()],
                 benchmark=list(enumerate([*items, None, "", "?!", "never seen", items[0]])))


def test_repeated_lines(spark, texts, tables):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert rows_by_id(line_dedup.line_dedup_report(spark, tables), "n_lines", "n_dropped", "kept_sha256") == want


def test_edited_texts(spark, texts, tables):
    ids = sorted(texts, reverse=True)
    want = {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        own = texts[i] or ""
        half = len(own) // 2
        want[i] = (len(own), sha(own[:len(own) - half] + (texts[after] or "")[:half]))
    assert rows_by_id(fingerprint.fingerprint_report(spark, tables), "n_chars", "edited_sha256") == want


def test_benchmark_windows(spark, texts, tables):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        w = words(text)
        for at in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[at:at + 10])].add(str(item))
    want = {}
    for i, text in texts.items():
        w, hit, items = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if found := windows.get(tuple(w[at:at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        want[i] = (len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    got = rows_by_id(contamination.contamination_report(spark, tables), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == want and any(x[4] for x in want.values()) and not all(x[4] for x in want.values() if x[0])


def test_url_rules(spark):
    rng = random.Random(13)
    hosts = ["example.com", "WWW.example.com", "a.www.example.com", "notexample.com", "com", "b.net", "net", "xnet", "my-ads.org", "bads.org", ""]
    tails = ["", "/", "/en/", "/en", "/es/1", "/fr/?/es/", "?/en/", "#/fr/", "/EN/", "/x://net/es/"]
    urls = [rng.choice(["http://", "://", "", "x:/"]) + h + t for h in hosts for t in tails for _ in range(2)] + [None]
    want = {}
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path, host = re.match(r"[^?#]*", rest[len(host):])[0], host.translate(LOWER)
        fits = [(len(h + p), h + p, v) for h, p, v in url_filter.RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        listed = set(re.split(r"[.-]", host)) & set(url_filter.LISTED_WORDS)
        want[i] = (host, path, *(max(fits)[1:] if fits else (None, "block" if listed else "allow")))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert rows_by_id(url_filter.judge_urls(pages), "host", "path", "rule", "verdict") == want


def test_longest_conversations(spark):
    # Invented turns of two words, so that many logs begin like others.
    rng = random.Random(14)
    logs = {i: tuple((("user", "assistant")[n % 2], rng.choice(["yes", None])) for n in range(rng.randint(1, 5))) for i in range(60)}
    turns = [(i, n, *turn) for i, log in logs.items() for n, turn in enumerate(log)]
    rng.shuffle(turns)
    begun = {log[:n] for log in logs.values() for n in range(1, len(log))}
    want = {}
    for log in set(logs.values()) - begun:
        same = [i for i, x in logs.items() if x == log]
        want[min(same)] = (len(log), len(same), "".join(f"<|im_start|>{r}\n{t or ''}<|im_end|>\n" for r, t in log))
    got = conversations.format_conversations(spark.createDataFrame(turns + turns[:9], SCHEMAS["conversations"]))
    assert rows_by_id(got, "n_turns", "n_copies", "text") == want


def test_perplexity_of_the_interpolated_model(spark):
    rng = random.Random(15)
    docs = spark.createDataFrame([(i, " ".join(rng.choices(["a", "b", "c!", "dé", "E"], [5, 3, 2, 1, 1], k=rng.randint(0, 30))), "en")
                                  for i in range(80)], "doc_id long, text string, lang string")
    rows = [(r.doc_id, r.key & 1, ["<s>", "<s>", *re.findall(r"[^\W_]+|[^\w\s]+", r.text), "</s>"])
            for r in docs.withColumn("key", text_key(F.col("text"))).collect()]
    counts = [Counter(), Counter(), Counter()]  # of one, two and three words, each with its half
    for i, half, w in rows:
        if i < 50 and len(w) > 3:
            counts[2].update((half, *w[n - 2:n + 1]) for n in range(2, len(w)))
    for n in (1, 0):
        counts[n].update((half, *w[1:]) for half, *w in counts[n + 1])
    total, taken_all, taken = Counter(), Counter(), []
    for c in counts:
        n1, n2, n3, n4 = (max(sum(x == k for x in c.values()), 1) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        taken.append([min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))])
        for gram, n in c.items():
            total[gram[:-1]] += n
            taken_all[gram[:-1]] += taken[-1][min(n, 3) - 1]

    def probability(half, *w):
        lower = probability(half, *w[1:]) if len(w) > 1 else 1 / (len(counts[0]) + 1)
        if (context := (half, *w[:-1])) not in total:
            return lower
        n = counts[len(w) - 1][half, *w]
        return ((n - taken[len(w) - 1][min(n, 3) - 1] if n else 0) + taken_all[context] * lower) / total[context]

    for parts in (None, 4):  # n-grams handled at once, or in several parts
        got = rows_by_id(quality.judge_quality(docs, docs.where("doc_id < 50"), parts=parts), "perplexity")
        for i, half, w in rows:
            if len(w) == 3:
                assert got[i] == (None,)
            else:
                logs = [math.log(probability(1 - half, *w[n - 2:n + 1])) for n in range(2, len(w))]
                assert got[i][0] == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-9)


def test_tables_without_rows(spark, tmp_path):
    empty = write(spark, str(tmp_path))
    for report in (
            repeats.repeat_report, conversations.chat_texts, line_dedup.line_dedup_report, url_filter.url_verdicts,
            fingerprint.fingerprint_report, contamination.contamination_report, quality.quality_report, packing.packing_report,
            near_dedup.near_duplicate_report, toxicity.toxicity_report, fill_in_middle.fill_in_middle_report,
            token_counts.token_count_report, alignment.alignment_report):
        assert report(spark, empty).collect() == [], report.__name__
