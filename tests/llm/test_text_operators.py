"""Every text operator against a brute-force version, an exact round trip or held-out accuracy,
over small rows that include null, empty, repeated and very long texts."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from sparktab.llm import (contamination, language, main_text, near_duplicates, nearest_vectors,
                          ngram_scores, packing, piece_encoding, quality, queries, sharding)
from sparktab.llm.batches import shuffles_deleted, stored
from sparktab.llm.components import connected_components
from sparktab.llm.elias_fano import EliasFano

DRAW = random.Random(7)
VOCABULARY = ["".join(DRAW.choices("abcdefgh", k=DRAW.randint(2, 7))) for _ in range(400)]


def made_up(words: int) -> str:
    return " ".join(DRAW.choices(VOCABULARY, k=words))


def changed(text: str, times: int) -> str:
    words = text.split()
    for _ in range(times):
        words[DRAW.randrange(len(words))] = DRAW.choice(VOCABULARY)
    return " ".join(words)


ORIGINAL = made_up(150)
# made-up documents: copies, near copies in a chain, unrelated, short, odd and very long ones
TEXTS = ([None, "", " \n\t", "one", "ONE", "one two three", made_up(30_000), "x" * 50_000, "é ß 日本"]
         + [ORIGINAL] * 3 + [changed(ORIGINAL, n % 9) for n in range(60)]
         + [made_up(DRAW.randint(1, 80)) for _ in range(40)])


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "clash", i % 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, ids int")


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_components(spark):
    links = [(1, 2), (3, 2), (2, 1), (5, 5), (7, 9), (9, 8)] + [(100, 100 + i) for i in range(1, 60)]
    links += [(i, i + 1) for i in range(200, 260)]
    found = dict(map(tuple, connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()))
    assert {found[i] for i in (1, 2, 3)} == {1} and {found[i] for i in (7, 8, 9)} == {7}
    assert {found[i] for i in range(100, 160)} == {100}
    assert {found[i] for i in range(200, 261)} == {200}


def test_near_duplicates_equal_all_pairs(documents, no_documents):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set()
            for t in TEXTS]
    group = list(range(len(TEXTS)))
    for a in range(len(TEXTS)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert [found[i].component_id for i in range(len(TEXTS))] == group
    assert [found[i].n_shingles for i in range(len(TEXTS))] == list(map(len, sets))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())
    assert near_duplicates.near_duplicates(no_documents).count() == 0


def test_a_group_over_the_limit_of_a_task_is_compared_in_blocks(documents, monkeypatch):
    whole = near_duplicates.near_duplicates(documents).collect()
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 8)
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 1000)
    assert sorted(near_duplicates.near_duplicates(documents).collect()) == sorted(whole)


@pytest.mark.parametrize("known", [1, 4])
def test_linked_sets_reach_all_that_any_pair_reaches(known):
    draw = np.random.default_rng(3)
    base = np.arange(40, dtype=np.uint64)
    for _ in range(60):
        sets = [base] * known + [np.unique(np.concatenate(
            (draw.choice(base, draw.integers(1, 40), replace=False),
             draw.integers(40, 60, draw.integers(0, 12), dtype=np.uint64))))
            for _ in range(draw.integers(1, 25))]
        tree = list(range(len(sets)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                both = len(np.intersect1d(a, b))
                if 100 * both >= 75 * (len(a) + len(b) - both):
                    old, new = max(tree[i], tree[j]), min(tree[i], tree[j])
                    tree = [new if t == old else t for t in tree]
        links, found = near_duplicates.link_sets(sets, np.arange(len(sets)) < known, 75)
        assert found.tolist() == tree
        assert len(links) == len(sets) - known + 1 - len(set(tree))


def test_rows_linked_with_their_representative_meet_no_other_block(spark):
    met = spark.sparkContext.accumulator(0)

    def compare(batches):
        """Links all rows of a task but every hundredth with the representative."""
        for batch in batches:
            met.add(batch.num_rows)
            for row in batch.to_pylist():
                apart = row["doc_id"] % 100 == 7
                yield pa.RecordBatch.from_pylist(
                    [{"a": row["doc_id"], "b": None if apart else 0,
                      "split_group": row["split_group"] if apart else None}],
                    pa.schema([("a", pa.int64()), ("b", pa.int64()), ("split_group", pa.int64())]))

    def rows_met(n):
        met.value = 0
        rows = spark.range(n).select(F.col("id").alias("doc_id"), F.lit(1).cast("long").alias("group"))
        near_duplicates.links_in_groups(rows, "group", F.lit(1), 100, compare).collect()
        return met.value

    # each block once with the representative, once more with the rest; the rest in all blocks
    assert rows_met(1000) == 1000 + 9 + 1000 + 10 * 9


def test_passages_equal_a_search_for_every_window(spark, documents, no_documents):
    def parts(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    items = [("a", ORIGINAL), ("b", " ".join(TEXTS[6].split()[500:530])), ("c", "one"), ("d", None),
             ("e", "one two"), ("f", "one two"), ("g", "!!"), (None, "one"), ("h", made_up(40))]
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination.find_passages(
        documents, spark.createDataFrame(items, "item_id string, text string")).collect()}
    windows = defaultdict(set)
    for item, text in items:
        w = parts(text)
        for i in range(max(1, len(w) - 9) if w and item else 0):
            windows[tuple(w[i:i + 10])].add(item)
    for i, text in enumerate(TEXTS):
        w, hit, seen = parts(text), set(), set()
        for n in {len(x) for x in windows}:
            for at in range(len(w) - n + 1):
                if here := windows.get(tuple(w[at:at + n])):
                    hit.update(range(at, at + n))
                    seen |= here
        assert found[i] == (len(w), len(hit), sorted(seen))
    assert contamination.find_passages(no_documents, documents.select(
        F.col("doc_id").alias("item_id"), "text")).count() == 0


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_those_of_the_library(documents, no_documents):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    for r in piece_encoding.encode_documents(documents, model_file()).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [1, *library.encode(TEXTS[r.doc_id] or ""), 2]
        assert r.decoded == library.decode(ids)
    assert piece_encoding.encode_documents(no_documents, model_file()).count() == 0


def test_pieces_of_unusual_text():
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    with open(model_file(), "rb") as file:
        pieces = piece_encoding.PieceModel(file.read())
    signs = [" ", "   ", "a", "The", "\n", "\t", "23", "é", "▁", "日本", "😀", "\0", "<s>", "<0x0A>", "=="]
    for _ in range(3000):
        text = "".join(DRAW.choices(signs + VOCABULARY[:20], k=DRAW.randint(0, 25)))
        packed = pieces.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == [1, *library.encode(text), 2]
        assert pieces.decode(packed) == library.decode(library.encode(text))


def test_marginals_equal_the_sum_over_all_paths():
    draw = np.random.default_rng(0)
    counts = np.array([3, 0, 1, 70, 64])
    scores, steps = draw.normal(size=(counts.sum(), 3)), draw.normal(size=(3, 3))
    found, start = language.marginals(scores, counts, steps), 0
    for n in counts[counts > 0]:
        single, _ = language.expectations(scores[start:start + n][None], steps)
        assert np.allclose(found[start:start + n], single[0])
        start += n
    weight = np.zeros((3, 3))
    for path in np.ndindex(3, 3, 3):
        w = math.exp(sum(scores[i, y] for i, y in enumerate(path))
                     + sum(steps[a, b] for a, b in zip(path, path[1:])))
        weight[range(3), path] += w
    assert np.allclose(found[:3], weight / weight.sum(axis=1, keepdims=True))


def test_languages_of_held_out_and_odd_texts(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    known = docs.select("doc_id", "text", F.col("lang").alias("language"))
    model = language.fit_languages(known.where("doc_id % 4 != 0"))
    found = language.detect_language(docs.where("doc_id % 4 = 0 and text is not null"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {tuple(r)[2:] for r in language.detect_language(odd, model).collect()} == {("und", 0.0)}
    assert language.fit_languages(known.limit(0)) is None
    assert {r.lang_pred for r in language.detect_language(odd, None).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    known = labels.select("doc_id", F.col("quality").alias("label"))
    weights = quality.fit_quality(docs, known.where("doc_id % 3 != 0"))
    found = quality.score_quality(docs.join(labels, "doc_id").where("doc_id % 3 = 0"), weights)
    right = (F.col("score") >= 0.5) == (F.col("quality") == 1)
    assert found.agg(F.avg(right.cast("int"))).first()[0] > 0.95
    # repeated documents and labels, and labels of no or another kind, change nothing
    odd = known.unionByName(known).unionByName(known.selectExpr("doc_id", "7 as label")).unionByName(
        known.selectExpr("doc_id", "cast(null as int) as label"))
    again = quality.fit_quality(docs.unionByName(docs), odd.where("doc_id % 3 != 0"))
    assert (again == weights).all()
    nothing = quality.fit_quality(docs, known.limit(0))
    assert {r.score for r in quality.score_quality(docs.limit(5), nothing).collect()} == {0.5}


def test_elias_fano_successors():
    draw = np.random.default_rng(1)
    for n, limit in ((0, 9), (1, 1), (50, 7), (900, 10 ** 11), (5000, 5000)):
        values = np.sort(draw.integers(0, limit, n))
        coded, x = EliasFano(values, limit), draw.integers(0, limit, 500)
        place, found = coded.successor(np.concatenate([x, values]))
        assert (place == np.searchsorted(values, np.concatenate([x, values]))).all()
        assert (found == np.isin(np.concatenate([x, values]), values)).all()
        assert (coded[np.arange(n)] == values).all()


def test_scores_follow_the_counts(documents, no_documents):
    rows = documents.withColumn("training", F.col("doc_id") % 4 != 1)
    single, pairs, triples = Counter(), Counter(), Counter()
    tokens = [[*words(t), None] for t in TEXTS]
    for i, t in enumerate(tokens):
        if i % 4 != 1:
            single.update(t)
            pairs.update(zip([None, *t], t))
            triples.update(zip([None, *t], t, t[1:]))
    total = sum(single.values())
    new = sum(n == 1 for n in single.values()) / total
    new_pair = sum(n == 1 for n in pairs.values()) / total
    new_triple = sum(n == 1 for n in triples.values()) / triples.total()
    for r in ngram_scores.score_texts(rows).collect():
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.train_tokens) == (len(t), total)
        assert r.n_known == sum(w in single for w in t)
        base = sum(math.log10((single[w] + 0.5) / (total + 0.5 * (len(single) + 1))) for w in t)
        assert r.base_score == pytest.approx(base)
        score = 0.0
        for i, (a, b) in enumerate(zip([None, *t], t)):
            alone = (1 - new) * single[b] / total if single[b] else new
            after = new_pair if single[a] else 1.0
            chance = after * alone + (1 - new_pair) * pairs[a, b] / max(single[a], 1)
            two = (t[i - 2] if i > 1 else None, a)
            if i and pairs[two]:
                chance = new_triple * chance + (1 - new_triple) * triples[*two, b] / pairs[two]
            score += math.log10(chance)
        assert r.score == pytest.approx(score, abs=len(t) * 2 * ngram_scores.STEP)
    assert ngram_scores.score_texts(no_documents.withColumn("training", F.lit(True))).count() == 0


def test_nearest_vectors_equal_all_products(spark, monkeypatch):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(400)]
    rows += [(i, rows[3][1]) for i in range(400, 700)]                  # one very common vector
    rows += [(700, None), (750, [1.0, None]), (800, [math.nan] * 8), (850, [math.inf] * 8),
             (900, [5.0]), rows[0]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows
             if v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                        if i != q)
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])}
    search = lambda: nearest_vectors.nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, search().collect())) == sorted(want)
    monkeypatch.setattr(nearest_vectors, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(nearest_vectors, "BLOCK_QUERIES", 3)
    assert sorted(map(tuple, search().collect())) == sorted(want)
    assert nearest_vectors.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_of_a_zero_query_and_of_repeated_ids(spark):
    search = lambda rows: sorted(map(tuple, nearest_vectors.nearest_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0)
        .collect()))
    # fewer close vectors than places for them, and a query without length
    few = [(0, [0.0, 0.001])] + [(i, [float(i), 1.0]) for i in range(1, 8)]
    assert search(few) == [(0, i, i, 0) for i in range(1, 6)]
    # one id fills the nearest places of its cell, and has another vector elsewhere
    often = [(0, [1.0, 0.0])] + [(1, [9.0, 0.0])] * 300 + [(1, [-9.0, 0.0])] + [
        (i, [float(10 - i), 1.0]) for i in range(2, 9)]
    assert search(often) == [(0, i, i, 65536 * (10 - i)) for i in range(1, 6)]


def test_packing_loses_nothing(documents, no_documents):
    encode = lambda t: np.array([*t.encode(), 256], np.uint32)
    held = defaultdict(dict)
    rows = packing.pack_documents(documents, encode, 257, 128).collect()
    for r in rows:
        ids, places = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u4")
        ends = r.cumulative_lengths
        assert len(ids) == 128 and ends[0] == 0 and (ids[ends[-1]:] == 257).all()
        for doc, offset, a, b in zip(r.doc_ids, r.offsets, ends, ends[1:]):
            held[doc][offset] = ids[a:b]
            assert (places[a:b] == np.arange(b - a)).all()
    for i, text in enumerate(TEXTS):
        assert (np.concatenate([held[i][k] for k in sorted(held[i])]) == encode(text or "")).all()
    assert packing.pack_documents(no_documents, encode, 257, 128).count() == 0


def test_packing_takes_the_tightest_fit():
    draw = np.random.default_rng(4)
    sizes, rooms, want = draw.integers(1, 101, 500), [], []
    for item in np.argsort(-sizes, kind="stable"):
        fits = [r for r in rooms if r >= sizes[item]]
        if fits:
            rooms.remove(min(fits))
        want.append((min(fits) if fits else 100) - sizes[item])
        rooms.append(want[-1])
    packed = packing.best_fit_decreasing(sizes, 100)
    assert sorted(100 - sizes[p].sum() for p in packed) == sorted(rooms)


def test_shards_are_even_and_stable(documents):
    names = [f"s{i}" for i in range(20)]
    before, after = sharding.lookup_table(names), sharding.lookup_table(names[:-1])
    assert np.ptp(np.bincount(before)) <= 1
    stayed = before != 19
    assert (before[stayed] == after[stayed]).mean() > 0.9
    placed = sharding.place_on_shards(documents, "doc_id", names, column="score")
    assert placed.count() == len(TEXTS) and placed.where("score is null").count() == 0
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 100)


def test_whole_documents_are_written_to_their_shards(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = queries.document_shards(spark, sf_small)
    assert found.columns == [*docs.columns, "shard"]
    assert sorted(found.drop("shard").collect(), key=repr) == sorted(docs.collect(), key=repr)
    assert all(f"/shard={r.shard}/" in r.file for r in found.select(
        "shard", F.input_file_name().alias("file")).collect())


def test_documents_without_an_id_of_their_own_are_judged_one_by_one(spark, scratch):
    other, leaked = made_up(60), made_up(60)
    rows = [(None, ORIGINAL), (5, ORIGINAL), (5, ORIGINAL), (7, other), (7, leaked), (None, leaked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    assert sorted(left.collect()) == sorted([(5, ORIGINAL), (7, other), (7, leaked)])
    spark.createDataFrame([("a", leaked)], "item_id string, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    left = corpus_pipeline.keep_uncontaminated(spark, docs, scratch)
    assert sorted(left.where("doc_id is not null").collect()) == [
        *[(5, ORIGINAL)] * 2, (7, other)] and left.count() == 4


PARAGRAPH = "A sentence of the article that is long enough to count as text, with more words. "


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>a<p>b<br>c", "a\n\nb c"),
    (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{PARAGRAPH * 3}<p>Short.</article>"
     "<footer>&copy; site</footer>", f"Title\n\n{(PARAGRAPH * 3).strip()}\n\nShort."),
    (f"<div><div class='main-menu'><a>x</a></div><div><p>{PARAGRAPH}</p><p>b</p></div><ul><li><a "
     f"href=a>one link</a><li><a href=b>two links</a></ul><div id=comments>{PARAGRAPH * 9}</div></div>",
     f"{PARAGRAPH.strip()}\n\nb"),
    ("<article><p>a</p><script>var x = '</p>'</script><div class=ad>buy</div><!-- c --></article>", "a"),
    # names that only tell what the page has beside its article
    ("<article class='post has-sidebar'><p>a</p></article><div class=sidebar>b</div>", "a"),
    ("<main class=widget><p>a</p><div class=comments>b</div></main>", "a"),
    (f"<div id=content class=with-comments><p>{PARAGRAPH}<p>b</div><p class=share>Share this", f"{PARAGRAPH.strip()}\n\nb"),
    (f"<div class='widget page'><p>{PARAGRAPH}<p>b</div><div class=sidebar>c</div>", f"{PARAGRAPH.strip()}\n\nb"),
    (f"<form><div class=menu><a>x</a></div><fieldset><p>{PARAGRAPH}<p>b</fieldset></form>", f"{PARAGRAPH.strip()}\n\nb"),
    (f"<span class=widget><p>{PARAGRAPH}<p>b</span>", f"{PARAGRAPH.strip()}\n\nb"),
    (f"<div><p>{PARAGRAPH}<p>b</div><form>Your name <input></form>", f"{PARAGRAPH.strip()}\n\nb"),
    # an article whose text stands beside the paragraphs of a quotation
    (f"<ul><li><a href=a>x</a></ul><div>{PARAGRAPH}<br><br>{PARAGRAPH}<blockquote><p>{PARAGRAPH}<p>{PARAGRAPH}"
     f"</blockquote>{PARAGRAPH}</div>", "\n\n".join(
         [(PARAGRAPH * 2).strip(), *[PARAGRAPH.strip()] * 3])),
    # readers' comments beside an article, two articles, and a marked word inside a line
    (f"<main><article><p>{PARAGRAPH * 3}</article><section><h2>Comments</h2><p>Hi there</section></main>",
     (PARAGRAPH * 3).strip()),
    (f"<article><p>{PARAGRAPH}a</article><article><p>{PARAGRAPH}b</article>", f"{PARAGRAPH}a\n\n{PARAGRAPH}b"),
    (f"<p>{PARAGRAPH}<span class='search-hit'>{'word ' * 9}</span></p>", f"{PARAGRAPH}{'word ' * 9}".strip()),
])
def test_main_text_of_made_up_pages(html, text):
    assert main_text.main_text(html) == text


def test_main_text_of_a_table_of_pages(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>new</p>", "old")],
                                  "page_id long, html string, text string")
    found = main_text.extract_main_text(pages)
    assert sorted(map(tuple, found.collect())) == [(1, ""), (2, "new")]


def test_deep_pages_take_time_in_line_with_their_length():
    for part in ("<div>", "<div>a", "<b hidden>", "</p></i></x>", "<ul><li>a", "<div class=ad>a"):
        start = time.process_time()
        main_text.main_text(part * 100_000 + "end")
        assert time.process_time() - start < 30


def test_white_space_of_any_length_is_packed(spark):
    text = "a  b" + " " * 1_000_000 + "c\n" + "\n" * 5_000
    encode, end = packing.byte_pair_ids(spark, f"{os.environ['TOKENIZER_DIR']}/{queries.RANKS}")
    assert "".join(packing.parts(text)) == text and list(packing.parts("a  b\n")) == ["a  b\n"]
    ids = encode(text)
    held = packing._encoding(open(f"{os.environ['TOKENIZER_DIR']}/{queries.RANKS}", "rb").read())
    assert ids[-1] == end and held.decode(ids[:-1].tolist()) == text
    assert encode("").tolist() == [end]


def test_languages_need_letters(spark, sf_small):
    known = spark.read.parquet(f"{sf_small}/documents.parquet").select(
        "doc_id", "text", F.col("lang").alias("language"))
    model = language.fit_languages(known)
    docs = spark.createDataFrame([("½ ② 12 _",), ("x²",)], "text string")
    assert [r.lang_pred == "und" for r in language.detect_language(docs, model).collect()] == [True, False]


def test_words_are_runs_of_letters_found_in_little_time():
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    letters = "".join(c if c.isalpha() else " " for c in every).split()
    assert language.runs_of_letters(every) == letters
    assert language.runs_of_letters("x²y ½ z_9a") == ["x", "y", "z", "a"]
    text = "naïve words, " * 100_000
    took = []
    for find in (language.runs_of_letters, lambda t: [c.isalpha() for c in t]):
        start = time.process_time()
        find(text)
        took.append(time.process_time() - start)
    assert took[0] < 8 * took[1]        # against looking at every sign by itself


def test_shuffle_files_go_once_a_table_is_written(spark):
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    rows = spark.range(1000).repartition(5, "id")       # still held, so not left to the clean-up
    held = tracker.shuffleStatuses().size()
    with shuffles_deleted(spark):
        assert stored(rows, "rows").count() == 1000
    assert tracker.shuffleStatuses().size() <= held
    assert stored(rows, "rows").count() == 1000         # still readable


def test_the_pipeline_keeps_texts_of_several_languages_and_all_columns(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    # three even parts, each in another language, beside made-up signs of no known one
    parts = [r.text for lang in ("de", "en", "fr", "es") for r in docs.where(
        (F.col("lang") == lang) & (F.length("text") > 900)).orderBy("doc_id").limit(1).collect()][:3]
    mixed = "\n".join(" ".join(p.split()[:60]) for p in parts)
    odd = docs.limit(1).select(F.lit(-1).cast("long").alias("doc_id"), F.lit(mixed).alias("text"),
                               "lang", "source", "n_chars")
    rows = docs.unionByName(odd).withColumns({"quality_score": F.lit("q"), "found_lang": F.lit("f")})
    left = corpus_pipeline.keep_known_language(spark, rows, sf_mid)
    assert left.columns == rows.columns and left.where("doc_id = -1").count() == 1
    assert left.where("found_lang != 'f'").count() == 0
    left = corpus_pipeline.keep_good_quality(spark, rows, sf_mid)
    assert left.columns == rows.columns and left.where("quality_score = 'q'").count() == left.count() > 0
