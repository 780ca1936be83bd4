"""Importance resampling, token counts and the conversation trie, against brute force over small
made-up rows with null, empty, repeated and very long texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from sparktab.llm import conversation_trie, importance, queries, token_counts

DRAW = random.Random(11)
WORDS = ["".join(DRAW.choices("abcdeé", k=DRAW.randint(1, 6))) for _ in range(60)]
LINE = "Read our Terms, please"


def made_up(words: int) -> str:
    return "".join(DRAW.choice(WORDS) + DRAW.choice([" ", " ", "-", "\n", "\n\n", ", "])
                   for _ in range(words))


TEXTS = ([None, "", "\n \n", "One", "A1 b\n\n--\nC", made_up(20_000), f"{LINE}\n" * 500]
         + [f"{LINE}\n{made_up(DRAW.randint(5, 60))}\n{LINE}" for _ in range(60)] + [LINE] * 3)


def features(text: str | None) -> tuple[list[int], int]:
    lower = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    pairs = [a + b" " + b for a, b in zip(words, words[1:])]
    return [crc32(f) % importance.BUCKETS for f in words + pairs], len(words)


def test_resampling_equals_counting_every_feature(spark):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)],
                                      "doc_id long, text string, score string")
    target = [made_up(30), None, LINE]
    found = importance.resample(documents, spark.createDataFrame([(t,) for t in target],
                                                                 "text string"), 40, 3)
    held = [features(t) for t in TEXTS]
    s = Counter(b for f, _ in held for b in f)
    t = Counter(b for x in target for b in features(x)[0])
    size = importance.BUCKETS
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + size)
                                          / ((s[b] + 1) * (t.total() + size)))) for b in s}
    want = []
    for i, (f, words) in enumerate(held):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        drawn = int(hashlib.sha256(f"3:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))
        want.append([i, len(f), weight, weight + noise, words])
    able = sorted((r for r in want if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n + 1 for n, r in enumerate(able[:len(able) * 40 // 100])}
    assert sorted(map(tuple, found.collect())) == [(*r[:4], rank.get(r[0])) for r in want]
    none = documents.limit(0)
    assert importance.resample(none, none).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return f"{os.environ['TOKENIZER_DIR']}/{queries.WORD_TOKENIZER}"


def test_token_counts_equal_those_of_the_library(spark, tokenizer_file, monkeypatch):
    signs = ["'s", "'re'll", "''s", "'S", "’s", " ", "\n", "\x85", "　", "don't", "x'd'm", "12", "½",
             "中文字", "é", "é", "Σ", "İ", "<|endoftext|>", "<|start", "👍🏽", "नमस्ते", "क़", "!!",
             "'", "\x00", "\x1c", "a" * 30, "Hello", "ation", "t", "re"]
    texts = [None, "", " ", "'", "'l", "x" * 20_000, "".join(DRAW.choices("aeinrst", k=30_000)), *TEXTS]
    texts += ["".join(DRAW.choices(signs, k=DRAW.randint(1, 30))) for _ in range(1500)]
    rows = [(str(i), t, 1) for i, t in enumerate(texts)] + [("0", None, 1), (None, "one", 1)]
    found = token_counts.count_tokens(spark.createDataFrame(
        rows, "doc_id string, text string, n_tokens int"), tokenizer_file).collect()
    library = Tokenizer.from_file(tokenizer_file)
    whole = [t or "" for _, t, _ in rows]
    sizes = [len(e.ids) for e in library.encode_batch(whole, add_special_tokens=False)]
    key = lambda r: (r[0] or "", r[2])
    assert sorted(map(tuple, found), key=key) == sorted(
        ((i, len(t.encode()), n) for (i, _, _), t, n in zip(rows, whole, sizes)), key=key)
    # texts cut into pieces, and states forgotten between them
    monkeypatch.setattr(token_counts, "PIECE_CHARS", 100)
    monkeypatch.setattr(token_counts, "RUN", 300)
    counter = token_counts.TokenCounter(open(tokenizer_file).read())
    for text, size in zip(whole[:40], sizes):
        counter.transducer.known = token_counts.SLOTS
        parts = list(token_counts.pieces(text))
        assert "".join(parts) == text and counter.count(parts).sum() == size


def nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node of the trie by grouping all beginnings of all conversations."""
    members = defaultdict(list)
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for node, held in members.items():
        own = (len(held) - 1) * len(node[-1][1].split()) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += own
            leaves[node[:d]] += children[node] == 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(((min(held), len(n), min(members[n[:-1]]) if n else None, len(held), children[n],
                    leaves[n], saved[n], digest(c for c in held if len(conversations[c]) == len(n)))
                   for n, held in members.items()), key=repr)


def test_conversation_nodes_equal_all_common_beginnings(spark):
    said = [("user", "hi there"), ("bot", "hello"), ("user", None), (None, "a b  c"), ("bot", "")]
    talks = {i: [DRAW.choice(said[:2 + i % 4]) for _ in range(DRAW.randint(1, 11))] for i in range(120)}
    talks |= {i: said * 2 for i in range(200, 260)}                     # many copies
    talks |= {300: said * 60, 301: said * 60 + said[:1], 302: said * 40}    # and very long ones
    rows = [(c, n if n else None, r, t, 0) for c, turns in talks.items() for n, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "lost", 0)]
    DRAW.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    silent = spark.createDataFrame([(-5,), (3,), (None,), (-5,)], "conv_id long")
    found = conversation_trie.conversation_trie(turns, silent)
    plain = {c: [(r or "", t or "") for r, t in turns] for c, turns in talks.items()}
    assert sorted(map(tuple, found.collect()), key=repr) == nodes(plain | {-5: []})
    assert conversation_trie.conversation_trie(turns.limit(0)).count() == 0
