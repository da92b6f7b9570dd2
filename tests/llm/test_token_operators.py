"""Fill-in-the-middle, token counts and token alignment against the libraries and plain code."""

import hashlib
import json
import os
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm import alignment, fill_in_middle, token_counts
from daybook.llm.words import word_pattern
from daybook.tables import read_table

# Made up for the tests: white space of all kinds, strings of special tokens, marks, and characters of many bytes.
ODD_TEXTS = [None, "", " ", "a ", "a  b\n\n c\r\n\td\r", "x<|endoftext|> <s> y</s>", "a▁b", "日本語 のテキスト　です", "x\x00y \x1c z\x85\x85 q",
             "\n\n", "a\r b\r\rc;\r d", "naïve café 🎉🎉 1234 56.7 it's", "a" * 3000, "  lead", "<P>a<S>b<M>c", "<", "P>é<S", "ﬁ é",
             "same text", "same text", "the end. " * 500]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def odd(spark):
    """Every text under its number, two rows with one id, one without an id, and columns named like results."""
    rows = [(i, x, 7, "kept") for i, x in enumerate(ODD_TEXTS)] + [(3, "other text", 7, "kept"), (None, "no id", 7, "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, groups string").repartition(3)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def cut_plainly(key, text):
    text, seed = text or "", sha(f"1:{'' if key is None else key}")
    draw = [int(seed[i:i + 8], 16) for i in (0, 8, 16, 24)]
    low, high = sorted(x % (len(text) + 1) for x in draw[:2])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if draw[3] % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def rearranged(docs, **options):
    made = docs.select("doc_id", "text", fill_in_middle.fill_in_middle("text", "doc_id", **options).alias("made"))
    return made.select("doc_id", "text", "made.*", fill_in_middle.restore("made.output", "made.form").alias("restored")).collect()


def test_fill_in_middle_cuts_characters(spark, data_root, odd):
    docs = odd.select("doc_id", "text").union(read_table(spark, os.path.join(data_root, "odd"), "documents").select("doc_id", "text"))
    rows = rearranged(docs)
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row)[2:7] == cut_plainly(row.doc_id, row.text)
        assert row.restored == (row.text or "")
    assert {x.form for x in rows} == {"plain", "psm", "spm"}


def test_fill_in_middle_cuts_lines(spark):
    texts = ["one\ntwo\n\nfour", "a\n", "\n", "é\nü\n" * 200]
    rows = rearranged(spark.createDataFrame([(i, texts[i % 4]) for i in range(80)], "doc_id long, text string"), unit="line")
    for row in rows:
        lines = row.text.splitlines(keepends=True)
        assert row.n == len(lines) and row.restored == row.text
        if row.form == "psm":
            cut = "".join(lines[:row.prefix_units])
            assert row.output.startswith(f"<P>{cut}<S>")
            assert row.output.endswith("<M>" + "".join(lines[row.prefix_units:row.prefix_units + row.middle_units]))


@pytest.mark.parametrize("share", [0.0001, 0.02, 0.3, 0.9, 1.0])
def test_boundaries_are_found_by_number(share):
    offsets = np.flatnonzero(np.random.default_rng(0).random(200_000) < share)
    found = fill_in_middle.BoundarySet(offsets)
    assert (found.select(np.arange(len(offsets))) == offsets).all()


def test_each_container_is_used_where_it_is_smallest():
    kinds = [type(fill_in_middle.container(np.array(x))) for x in (range(9, 5000), range(0, 100, 9), range(0, 65536, 3))]
    assert kinds == [fill_in_middle.Runs, fill_in_middle.Array, fill_in_middle.Bitmap]


def test_token_counts_equal_the_library(spark, data_root, odd, folder):
    file = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    docs = odd.select("text").union(read_table(spark, os.path.join(data_root, "odd"), "documents").select("text"))
    for learnt_from in (docs, docs.limit(0)):
        rows = docs.select("text", token_counts.token_counter(learnt_from, file)("text").alias("n")).collect()
        assert len(rows) == docs.count()
        for row in rows:
            assert row.n == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids), row.text


def test_frequent_words_hold_their_share(spark):
    texts = spark.createDataFrame([("a b b",), ("b c",), (None,), ("b" * 100,)], "text string")
    assert {x.word: x.n for x in token_counts.frequent_words(texts, 0.3).collect()} == {" b": 2}


def test_words_make_up_the_text():
    for text in filter(None, ODD_TEXTS):
        for inner in ("", "\r\x85"):
            assert "".join(word_pattern(inner).findall(text)) == text


def align_plainly(rows, folder):
    """Documents' alignments from whole texts and all pairs of tokens."""
    import sentencepiece
    from tokenizers import decoders
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    _, in_bytes = alignment.byte_level_tokens(first.to_str())
    assert all(decoders.ByteLevel().decode([first.id_to_token(i)]) == in_bytes[i].decode(errors="replace") for i in range(0, 50256, 7))

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    def spans(ids, value):
        ends = np.cumsum([len(value(x)) for x in ids]).tolist()
        return list(zip([0] + ends, ends, ids))

    found, documents = [], Counter()
    for key, text in rows:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if not text or not b"".join(map(in_bytes.get, a)) == b"".join(map(piece, b)) == f" {text}".encode():
            found.append((key, 0, 0, "", []))
            continue
        a, b = spans(a, in_bytes.get), spans(b, piece)
        links = [(x, y) for low, high, x in a for start, end, y in b if start < high and end > low]
        cuts = sorted({x[1] for x in a} & {x[1] for x in b})
        texts = [[[], []] for _ in cuts]
        for side, tokens in enumerate((a, b)):
            for _, end, x in tokens:
                texts[bisect_left(cuts, end)][side].append(str(x))
        found.append((key, len(a), len(b), ";".join("|".join(map(",".join, x)) for x in texts), links))
        documents.update(set(links))
    highest = Counter()
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    return [(key, groups, a, b, len(groups.split(";")) if groups else 0, len(links),
             sum(documents[x] == highest[x[0]] for x in links), sum(documents[x] for x in links))
            for key, a, b, groups, links in found]


def test_alignment_equals_all_pairs_of_tokens(spark, data_root, odd, folder, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 4000)
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    short = read_table(spark, os.path.join(data_root, "odd"), "documents").select("doc_id", "text").where("length(text) < 600")
    docs = odd.select("doc_id", "text").union(short)
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(alignment.align_tokenizers(docs, *files).collect()) == order(align_plainly(docs.collect(), folder))


def test_empty_tables(spark, odd, folder):
    none = odd.limit(0)
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    assert rearranged(none) == []
    assert none.select(token_counts.token_counter(none, files[0])("text")).count() == 0
    assert alignment.align_tokenizers(none, *files).count() == 0


def test_other_columns_stay_as_they_are(odd, folder):
    count = token_counts.token_counter(odd, os.path.join(folder, "byte_bpe_50k.json"))
    rows = odd.withColumns({"tokens": count("text"), "made": fill_in_middle.fill_in_middle("text", "doc_id")}).collect()
    assert {(x.n, x.groups) for x in rows} == {(7, "kept")} and len(rows) == len(ODD_TEXTS) + 2


def test_short_words_get_the_ids_of_the_library(folder):
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    encode, in_bytes = alignment.byte_level_tokens(definition)
    assert alignment.rank_encoder(definition, in_bytes)
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    chosen = random.Random(5)
    tokens = [x.decode(errors="ignore") for x in in_bytes.values()]
    words = ["".join(chosen.choices(tokens, k=chosen.randint(1, 5))) for _ in range(5000)]
    words += ["".join(chosen.choices("aab 's\n\t=-é€", k=chosen.randint(0, 80))) for _ in range(5000)]
    words += ["", "<|endoftext|>", " \n ", "=" * 64, "=" * 65]
    assert encode(words) == [x.ids for x in library.encode_batch(words, add_special_tokens=False)]
    other = json.loads(definition)
    other["model"]["merges"].reverse()
    assert alignment.rank_encoder(json.dumps(other), in_bytes) is None
