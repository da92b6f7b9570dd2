"""Corpus operators against brute force on small made-up rows.

The rows hold a null, an empty and a long text, repeated texts, a repeated row and
columns named like the operators' own results.
"""

import json
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm import (
    contamination, conversations, fingerprint, line_dedup, near_dedup, packing, quality, repeats, toxicity, url_filter,
)
from daybook.llm.common import CLEAN_UP, scratch_table, settle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept_lines int, id string, toxicity int"


def _words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 7))) for _ in range(n))


TEXTS = {
    1: "Shared line of text\n" + _words(1, 90), 2: "  shared LINE of text \nother\n\nother " + _words(2, 10), 3: None, 4: "",
    5: _words(1, 90), 6: _words(3, 4000), 7: _words(3, 4000) + " end", 8: "É one two\r\nthree", 9: "É one two\r\nthree",
    10: "short", 11: "ab " * 300, 12: _words(12, 6) + " " + " ".join(_words(5, 40).split()[3:20]) + " tail",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", None, 7, "x", 1) for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[9]], SCHEMA).cache()


def _by_id(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


def test_repeated_strings(docs):
    length, texts = 60, [(i, (t or "").encode()) for i, t in TEXTS.items()] + [(10, b"short")]
    seen = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    want = {}
    for key, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want[key] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g))
    got = _by_id(repeats.remove_repeats(docs, length), "doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert {k: (*v[:3], bytes(v[3])) for k, v in got.items()} == want


def test_line_dedup(docs):
    got = line_dedup.dedup_lines(docs)
    assert got.columns[:7] == [c for c in docs.columns if c != "kept_lines"] and got.count() == docs.count()
    kept = _by_id(got, "doc_id", "text", "kept_lines.n_lines", "kept_lines.n_dropped")
    assert kept[1] == (TEXTS[1], 2, 0) and kept[2] == (TEXTS[2].split("\n", 1)[1], 4, 1)
    assert kept[3] == kept[4] == ("", 1, 0) and kept[5] == ("", 1, 1) and kept[10] == ("short", 1, 0)
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_near_duplicates(docs):
    found = {r.doc_id: (r.fp, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    for i, t in TEXTS.items():
        assert found[i][0] % 2**64 == near_dedup.simhash((t or "").encode(), 3)
    close = {i: min(j for j in found if (found[i][0] ^ found[j][0]).bit_count() <= 3 or found[i][0] == found[j][0]) for i in found}
    assert {i: c for i, (_, c) in found.items()} == close
    assert sorted(r.doc_id for r in near_dedup.drop_near_duplicates(docs).select("doc_id").distinct().collect()) == sorted(set(close.values()))


def test_links_find_every_pair_in_reach(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for x in list(prints):
        for _ in range(4):
            prints.add(x := x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = [x - (x >> 63 << 64) for x in prints]
    links = near_dedup.link_fingerprints(spark.createDataFrame([(x,) for x in signed], "fp long"))
    found = {r.node: r.component for r in near_dedup.connected_components(links).collect()}
    want = {x: x for x in signed}
    while (new := {x: min(want[y] for y in signed if ((x ^ y) % 2**64).bit_count() <= 3) for x in signed}) != want:
        want = new
    assert {x: found.get(x, x) for x in signed} == want


def test_contamination(spark, docs):
    items = spark.createDataFrame([(1, " ".join(_words(5, 40).split())), (2, "ONE, two"), (3, None), (4, "!?"), (5, "absent words here")],
                                  "item_id long, text string")
    found = {r.id.key: (r.n_words, r.n_hit, r["items"]) for r in contamination.contamination(docs, items).collect()}
    assert found[12] == (24, 17, ["1"]) and found[8] == found[9] == (4, 2, ["2"])
    assert found[3] == found[4] == (0, 0, []) and found[6] == (4000, 0, [])
    assert {r.doc_id for r in contamination.drop_contaminated(docs, items).collect()} == set(TEXTS) - {8, 9, 12}
    near = contamination.proximity_matches(docs, items.where("item_id = 2")).collect()
    assert sorted(map(tuple, near)) == [(8, 2), (9, 2)]


def test_changed_passages(spark):
    words = _words(20, 40).split()
    changed = [f"other{i}" if i % 10 == 5 else w for i, w in enumerate(words)]
    mixed = random.Random(1).sample(changed, 40)
    texts = {1: _words(21, 30) + " " + " ".join(changed) + " end", 2: " ".join(mixed), 3: _words(22, 300), 4: "one three two"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, "one two three"), (3, "absent one")], "item_id long, text string")
    found = {r.id.key: (r.n_hit, r.near_items) for r in contamination.contamination(docs, items).collect()}
    assert found == {1: (0, ["1"]), 2: (0, []), 3: (0, []), 4: (0, [])}
    assert {r.doc_id for r in contamination.drop_contaminated(docs, items).collect()} == {2, 3, 4}


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), file, 512).orderBy("doc_id", "piece").collect()
    ids, sequences = {}, {}
    for r in rows:
        ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    encode = Tokenizer.from_file(file).encode
    for i, t in TEXTS.items():
        assert ids[i] == b"".join(x.to_bytes(4, "little") for x in [*encode(t or "", add_special_tokens=False).ids, 1])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) == -(-sum(r.length for r in rows) // 512)


def test_packing_encodes_words_of_letters_by_rank():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = packing.WordTokenizer(definition)
    words = [x.removesuffix("</w>") for x in json.loads(definition)["model"]["vocab"]]
    words += ["".join(random.Random(i).choices(packing.LETTERS, k=1 + i % 64)) for i in range(2000)]
    words = list(filter(packing.LETTERS_ONLY.fullmatch, words))
    ids, ends = tokenizer.encode_letters(words)
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == tokenizer.encode(words)
    # Made up: marks after words, next to special tokens, contractions and letters in two parts.
    texts = ["one*** two.$$$ three", "a<|endoftext|> b|> c<|endoftext|>.", "it's. 'll! e\u0301?? é?! ß&&&", "x" * 500 + "...", "\x01 a.", ""]
    ids, bounds = tokenizer.tokens(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == tokenizer.encode(texts)
    other = json.loads(definition)
    other["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {"Regex": "."}
    assert packing.WordTokenizer(json.dumps(other)).encode_letters is None


def test_fingerprints(docs):
    rows = {r.id.doc_id: r for r in fingerprint.compare_edits(docs).collect()}
    assert set(rows) == set(TEXTS) and rows[8].fp == rows[9].fp and rows[3].fp == rows[4].fp == [0, 0]
    assert rows[7].near_next > 0.95 and rows[6].near_edited > 0.6 and rows[1].n_chars == len(TEXTS[1])
    prints = fingerprint.add_fingerprints(docs.select("doc_id", "text"))
    all_prints = {tuple(r.fp) for r in prints.collect()}
    bits = lambda a, b: sum(((x ^ y) % 2**64).bit_count() for x, y in zip(a, b))
    got = {(tuple(r.query), tuple(r.fp), r.bits) for r in fingerprint.within_radius(prints, prints, 7).collect()}
    assert got == {(a, b, bits(a, b)) for a in all_prints for b in all_prints if bits(a, b) <= 7}


def test_fingerprints_equal_votes_counted_one_by_one(spark):
    texts = [None, "", " .,! ", "One", "one two", "One, TWO!", "É one two\r\nthree", "internationalization of considerations", _words(3, fingerprint.TERMS_AT_ONCE + 9)]
    rows = [*enumerate(texts), (None, "no id"), (4, "one two"), (4, "one")]
    prints = fingerprint.add_fingerprints(spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.length("text")))
    words = [re.findall(r"[^\s!-/:-@\[-`{-~]+", (text or "").lower()) for _, text in rows]
    terms = sorted({pair for w in words for pair in zip(w, w[1:] + [None])}, key=str)
    hashed = spark.createDataFrame(terms, "a string, b string").select("a", "b", *[F.xxhash64(F.lit(i), "a", "b") for i in range(fingerprint.HASHES)])
    hashes = {(r[0], r[1]): r[2:] for r in hashed.collect()}

    def votes(w, i):
        cast = [(min(len(a) + len(b or ""), fingerprint.MOST_WEIGHT), hashes[a, b][i]) for a, b in zip(w, w[1:] + [None])]
        fp = sum(1 << bit for bit in range(64) if 2 * sum(n for n, h in cast if h >> bit & 1) > sum(n for n, _ in cast))
        return fp - (fp >> 63 << 64)

    want = {(i, None if text is None else len(text), *[votes(w, k) for k in range(fingerprint.HASHES)]) for (i, text), w in zip(rows, words)}
    assert {(r.doc_id, r.n, *r.fp) for r in prints.collect()} == want
    # Hashes inside a function over arrays are interpreted, which takes most of the time.
    assert "zip_with" not in prints._jdf.queryExecution().optimizedPlan().toString()


def test_fingerprint_neighbours(spark):
    words = "a long invented line of words that says nothing in particular but goes on".split()
    text = " ".join(words * 40)
    rows = [(20, text), (5, text), (7, text + " end"), (40, "something else entirely, made up too"), (41, None), (60, ""), (None, text)]
    prints = fingerprint.add_fingerprints(spark.createDataFrame(rows, "doc_id long, text string").select(F.struct("doc_id").alias("id"), "text"))
    fps = {r.id.doc_id: r.fp for r in prints.collect()}
    bits = lambda a, b: sum(((x ^ y) % 2**64).bit_count() for x, y in zip(fps[a], fps[b]))
    smallest = {a: min(b for b in fps if b is not None and bits(a, b) == 0) for a in fps if a is not None}
    want = {a: sorted({smallest[b] for b in smallest if bits(a, b) <= fingerprint.RADIUS}) for a in (20, 40, 60)}
    assert {r.id.doc_id: r.near_ids for r in fingerprint.neighbours(prints).collect()} == want
    assert 5 in want[20] and want[60] == [41]


def test_urls(spark):
    urls = ["https://WWW.Example.com/en/1?q", "http://example.com/en/", "http://a.net/es/x", "http://b.casino-1.org/x#y", None,
            "no scheme", "http://good.org", "http://x.com?a", "http://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:] for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert got == [("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("example.com", "/en/", "example.com/en/", "block"),
                   ("a.net", "/es/x", "net/es/", "block"), ("b.casino-1.org", "/x", None, "block"), ("", "", None, "allow"),
                   ("", "", None, "allow"), ("good.org", "", None, "allow"), ("x.com", "", None, "allow"),
                   ("notexample.com", "/en/", "com/", "allow")]


def test_bloom_cascade_is_exact(spark):
    universe = spark.range(3000).selectExpr("concat('h', id) AS key")
    listed = universe.where("pmod(hash(key), 7) = 0")
    cascade = url_filter.build_cascade(listed, universe)
    found = universe.where(url_filter.is_listed(universe.key, cascade))
    assert len(cascade) > 1 and found.exceptAll(listed).count() == 0 and listed.exceptAll(found).count() == 0


def test_conversations(spark):
    # Made-up turns: 2 and 3 are snapshots of 1, 4 equals 1, 5 differs in its last turn.
    a, b, c = ("user", "hi"), ("assistant", "hello"), ("user", None)
    logs = {1: [a, b, c], 2: [a], 3: [a, b], 4: [a, b, c], 5: [a, ("assistant", "bye")]}
    rows = [(k, n, *turn) for k, turns in logs.items() for n, turn in enumerate(turns)]
    turns = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in conversations.format_conversations(turns).collect()}
    start = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n"
    assert got == {1: (3, 2, start + "hello<|im_end|>\n<|im_start|>user\n<|im_end|>\n"), 5: (2, 1, start + "bye<|im_end|>\n")}


def test_toxicity_on_held_out_labels(spark, data_root):
    rows = toxicity.toxicity_report(spark, os.path.join(data_root, "sf0.1"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    found = [(r.toxic, r.predicted) for r in rows.where("held_out").join(labels, "doc_id").collect()]
    hits = sum(t and p for t, p in found)
    assert hits > 0.85 * sum(t for t, _ in found) and hits > 0.9 * sum(p for _, p in found)


def test_texts_with_repeats_are_shuffled_once(spark, tmp_path):
    # Made-up texts around one common passage.
    rng = random.Random(4)
    part = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    common = part(150)
    spark.createDataFrame([(i, part(80) + common + part(80)) for i in range(20)], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    found = repeats.remove_repeats(spark.read.parquet(f"{tmp_path}/docs"), 50)
    assert all(r.n_removed >= 150 for r in found.collect())
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1


def test_settled_tables_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    shuffled = lambda: {f for top in folders for _, _, files in os.walk(top) for f in files if f.startswith("shuffle_") and f.endswith(".data")}
    old, setting = shuffled(), spark.conf.get(CLEAN_UP)
    rows = settle(spark.range(1000).groupBy(F.col("id") % 7).count())
    end = time.monotonic() + 20  # Spark deletes them in the background
    while (left := shuffled() - old) and time.monotonic() < end:
        time.sleep(0.1)
    assert not left and rows.count() == 7 and spark.conf.get(CLEAN_UP) == setting


def test_scratch_tables_are_deleted(spark):
    with scratch_table(spark.range(9).groupBy(F.col("id") % 3).count()) as rows:
        folder = os.path.dirname(rows.inputFiles()[0].removeprefix("file://"))
        assert rows.count() == 3 and os.path.isdir(folder)
    assert not os.path.exists(folder)


def test_quality_keeps_trusted_text(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = quality.quality_report(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    share = lambda q: sum(r.keep for r in rows if r.quality == q) / sum(r.quality == q for r in rows)
    assert share(1) > 0.98 and share(0) < 0.5


def test_models_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(docs.drop("toxicity"), labels).count() == docs.count()
    assert quality.judge_quality(docs, labels).where("keep").count() == len(TEXTS)


def test_quality_sees_the_order_of_words(spark):
    # Made-up words with equal ends, always in the same order in trusted text.
    words, rng = [f"abc{x}cba" for x in "defghijklmnopqrs"], random.Random(2)
    trusted = [(i, " ".join((words[i % 16:] + words[:i % 16]) * 4 + [f"t{i % 5}"]), "en") for i in range(60)]
    mixed = [(i, " ".join([*rng.sample(words * 4, 64), "t1"]), "en") for i in range(60, 70)]
    docs = spark.createDataFrame([*trusted, *mixed], "doc_id long, text string, lang string")
    found = _by_id(quality.judge_quality(docs, docs.where("doc_id < 60")), "doc_id", "perplexity", "keep")
    assert max(found[i][0] for i in range(60)) < min(found[i][0] for i in range(60, 70))
    assert not any(found[i][1] for i in range(60, 70))


@pytest.fixture()
def clashing(spark):
    """Invented documents that share an id or a whole row, and carry the operators' own column names."""
    w, u = " ".join(f"w{i}" for i in range(300)), "\n".join(f"some line number {i} of a text" for i in range(80))
    rows = [(1, w), (2, w), (2, u), (3, u + "\nx"), (1, w), (None, w), (None, "on its own"), (4, None), (5, "")]
    names = ["toxicity", "kept_lines", "_id", "_keep", "_text_id", "id", "version", "document", "a.b"]
    return spark.createDataFrame([(*x, *range(9)) for x in rows], f"doc_id long, text string, {', '.join(f'`{x}` long' for x in names)}")


def test_filters_keep_one_text_of_each_group_and_all_columns(spark, clashing):
    kept = near_dedup.drop_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    found = sorted(((x.doc_id, (x.text or "")[:4]) for x in kept.collect()), key=str)
    assert found == [(1, "w0 w"), (2, "some"), (4, ""), (None, "on i")]
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    for result in (kept, toxicity.drop_toxic(clashing, labels, threshold=1.1), line_dedup.drop_repeated_lines(clashing)):
        assert result.columns == clashing.columns
        assert {tuple(x)[2:] for x in result.collect()} == {tuple(range(9))}
    lines = {x.doc_id: x.text for x in line_dedup.drop_repeated_lines(clashing.where("doc_id > 1")).collect()}
    assert lines[3] == "x" and lines[4] == ""
    for result in (near_dedup.drop_near_duplicates(clashing.limit(0)), line_dedup.drop_repeated_lines(clashing.limit(0))):
        assert result.count() == 0
