"""Prefix trie, token files and infilling against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citysense.llm import byte_tokens, infilling, prefix_trie, token_files
from citysense.llm.byte_tokens import TokenMemory


# --- prefix trie; the chats are made up ---

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(chats):
    nodes = defaultdict(list)
    for key, turns in chats.items():
        for end in range(len(turns) + 1):
            nodes[turns[:end]].append(key)
    children = Counter(n[:-1] for n in nodes if n)
    leaves, saved = Counter(), Counter()
    for node, members in nodes.items():
        for end in range(len(node) + 1):
            leaves[node[:end]] += not children[node]
            saved[node[:end]] += (len(members) - 1) * (len(node[-1][1].split()) if node else 0)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return Counter(
        (len(n), min(m), min(nodes[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], digest(k for k in m if len(chats[k]) == len(n)))
        for n, m in nodes.items())


def test_trie_equals_plain_version(spark):
    rng = random.Random(3)
    chats = {key: tuple((rng.choice("ua"), rng.choice(["", "a b", "c"])) for _ in range(rng.choice([0, 1, 3, 8, 9]))) for key in range(-3, 150)}
    long = tuple(("u", f"line {i}") for i in range(70))
    chats |= {200: long, 201: long[:64], 202: long[:65] + (("a", "other"),), 203: long, 900_000: long}
    rows = [(key, i, role, text) for key, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    got = prefix_trie.describe_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(k,) for k in chats], "conv_id long"))
    assert Counter(tuple(r) for r in got.collect()) == plain_trie(chats)


def test_trie_of_odd_and_missing_turns(spark):
    rows = [(1, None, None, None), (1, 0, "u", "x"), (1, 0, "u", "x"), (2, 5, "", ""), (2, 7, "u", "x"), (2, 8, "u", "x"), (None, 0, "u", None)]
    got = {(r.depth, r.conv_id): (r.n_convs, r.n_leaves) for r in prefix_trie.describe_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {(0, 1): (3, 2), (1, 1): (2, 1), (2, 1): (2, 1), (3, 1): (2, 1), (1, None): (1, 1)}
    assert prefix_trie.describe_trie(spark.createDataFrame([], TURNS)).count() == 0


# --- token files ---

@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def test_remembered_stretches_equal_the_library(tokenizer_json):
    rng = random.Random(1)
    parts = ["a", "word", " ", "  ", "\n", "\xa0", "\x85", "　", " ", "'s", "'", "é", "1", "²", ".", ",", "\t", "\x1c", "_", "😀", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)] + [None, "", "x" * 5000]
    memory, library = TokenMemory(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)
    for _ in range(2):
        ids, counts = memory.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoding_many_texts_takes_little_memory(tokenizer_json):
    memory, texts = TokenMemory(tokenizer_json), pa.array(["some words that come again " * 40] * 8000)
    memory.encode(texts[:1])
    tracemalloc.start()
    ids, counts = memory.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(counts) == 8000 and counts.sum() == len(ids) and peak < 60e6


def test_forgotten_stretches_are_encoded_anew(tokenizer_json, monkeypatch):
    monkeypatch.setattr(byte_tokens, "REMEMBERED", 200)
    rng, memory, library = random.Random(4), TokenMemory(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)
    for _ in range(40):
        texts = [" ".join(f"w{min(rng.choices(range(400), k=3))}é" for _ in range(20)) for _ in range(8)]
        ids, counts = memory.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(memory.keys) < 400


def test_planes_hold_any_ids():
    ids = np.array([0, 1, 255, 256, 2**31, 2**32 - 1] * 50, np.uint32)
    data, lengths = token_files.pack(ids)
    assert np.array_equal(token_files.unpack(memoryview(data), len(ids), lengths), ids)


def test_token_files_round_trip(spark, tmp_dir, tokenizer_json, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 100_000)
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["ö\n", "token", "files", "\0", "x1"], k=rng.randrange(200)))) for i in range(0, 900, 3)]
    rows += [(None, "no key"), (1, None), (2, ""), (4, "long text " * 60_000)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in rows], "doc_id long, text string, mark string, ids int")
    token_files.write_token_files(docs, f"{tmp_dir}/tokens", tokenizer_json, end_id=2)
    got = sorted(token_files.read_token_files(spark, f"{tmp_dir}/tokens").collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_buffer(tokenizer_json), 0
    for row, (key, text) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.key, row.start, row.n_ids, np.frombuffer(row.ids, "<u4").tolist()) == (key, start, len(ids), ids)
        start += len(ids)


def test_no_documents_give_no_tokens(spark, tmp_dir, tokenizer_json):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_dir}/none", tokenizer_json, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_dir}/none").count() == 0


# --- infilling ---

def test_infilling_moves_whole_lines_and_restores(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(["a", "\n", "é😀", "$1", "\\", "<P", "\r\n", "x>"], k=rng.randrange(30))) for _ in range(300)]
    texts += [None, "", "has <S> inside", "line\n" * 100_000, "y" * 300_000, "\n\n"]
    docs = spark.createDataFrame([(i, t, "kept", "old") for i, t in enumerate(texts)], "doc_id long, text string, row string, infilled string")
    made = infilling.add_infilling(docs)
    assert made.columns == ["doc_id", "text", "row", "infilled"]
    forms = Counter()
    for r in made.withColumn("back", infilling.restore(F.col("infilled.output"), F.col("infilled.form"))).collect():
        text, example = r.text or "", r.infilled
        forms[example.form] += 1
        assert r.back == text and r.row == "kept" and example.n == text.count("\n") + (text != "" and text[-1] != "\n")
        if example.form == "plain":
            assert example.output == text and example.prefix_chars is None
            continue
        a, b = example.prefix_chars, example.prefix_chars + example.middle_chars
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        assert all(not part or part[-1] == "\n" or not rest for part, rest in ((prefix, middle + suffix), (middle, suffix)))
        assert example.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if example.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert forms["plain"] >= 3 and min(forms["psm"], forms["spm"]) > 100


def test_share_of_changed_texts_is_a_parameter(spark):
    docs = spark.createDataFrame([(i, "a\nb\n") for i in range(400)] + [(None, "a")], "doc_id long, text string")
    forms = Counter(r.form for r in infilling.add_infilling(docs, percent=25, suffix_first_percent=0).select("infilled.form").collect())
    assert 60 < forms["psm"] < 140 and forms["spm"] == 0
