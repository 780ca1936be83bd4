"""Near-duplicate documents by b-bit MinHash.

A document is its set of distinct word shingles. Documents with equal sets form one class, of
which the least id goes on. Bands of minima give candidate groups; inside a group, signatures
that keep only the low bits of each minimum are compared by bit counts, corrected for chance
agreement. Whatever may reach the wanted similarity is settled on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.llm.batches import (IdFilter, hash_words, stored, text_slices, utf8, whole_groups,
                                  word_hashes)
from sparktab.llm.components import connected_components

WORDS = 5
ROWS, BANDS, LOW_BITS = 4, 32, 4
HASHES = ROWS * BANDS
SIGNATURE = HASHES * LOW_BITS // 64
GROUP_ROWS, GROUP_SHINGLES = 4096, 2_000_000

_seeds = np.random.default_rng(20240229)
FACTORS = _seeds.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _seeds.integers(0, 1 << 32, HASHES, dtype=np.uint32)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def shingle_sets(words: np.ndarray, counts: np.ndarray, k: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each document.

    ``words`` holds the word hashes of all documents end to end, ``counts`` the words of each.
    A document of fewer than ``k`` words has one shingle, its whole sequence; without words
    its set is empty.
    """
    spans = np.maximum(len(words) - k + 1, 0)
    rolled = words[:spans].copy()
    for i in range(1, k):
        rolled = _mixed(rolled) + words[i:i + spans]
    rolled = _mixed(rolled)
    sets, start = [], 0
    for n in counts.tolist():
        if n >= k:
            h = np.sort(rolled[start:start + n - k + 1])
            sets.append(h[np.concatenate(([True], h[1:] != h[:-1]))])
        elif n:
            whole = xxhash.xxh3_64_intdigest(words[start:start + n].tobytes())
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
        start += n
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    if len(x) * 4 < 1 << 17:
        return (x[None, :] * FACTORS[:, None] + OFFSETS[:, None]).min(axis=1)
    return np.array([(x * a + b).min() for a, b in zip(FACTORS, OFFSETS)], np.uint32)


def signature(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima, packed into 64-bit words."""
    per_word = 64 // LOW_BITS
    low = (least & np.uint32((1 << LOW_BITS) - 1)).astype(np.uint64).reshape(-1, per_word)
    return np.bitwise_or.reduce(low << (np.arange(per_word, dtype=np.uint64)
                                        * np.uint64(LOW_BITS)), axis=1)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of signature rows from the share of equal fields, less chance agreement."""
    x = a ^ b
    for shift in (1, 2):
        x = x | (x >> np.uint64(shift))
    differ = np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
    chance = 2.0 ** -LOW_BITS
    return (1 - differ / HASHES - chance) / (1 - chance)


class Forest:
    """Union-find over the rows of one piece of work; keeps the links that joined two trees.
    The root of a tree is its first row."""

    def __init__(self, parent: np.ndarray):
        self.parent, self.links = parent, []

    def roots(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if (up == self.parent).all():
                return up
            self.parent = up

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        parent = self.parent
        for a, b in zip(left.tolist(), right.tolist()):
            x, y = a, b
            while parent[x] != x:
                x = parent[x]
            while parent[y] != y:
                y = parent[y]
            if x != y:
                parent[max(x, y)] = min(x, y)
                self.links.append((a, b))


def _features(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_hashes()
        for batch in text_slices(batches):
            words = [t.lower().split() for t in utf8(batch.column("text"))]
            counts = np.array([len(w) for w in words])
            flat = hash_words(table, [x for w in words for x in w])
            sets = shingle_sets(flat, counts, k)
            keys, bands, packed = [], [], []
            for s in sets:
                keys.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                least = minima(s) if len(s) else np.zeros(HASHES, np.uint32)
                band = np.arange(BANDS, dtype=np.uint64)
                for row in least.reshape(BANDS, ROWS).T:
                    band = _mixed(band + row)
                bands.append(band.view(np.int64))
                packed.append(signature(least).view(np.int64))
            longs = lambda rows, n: pa.ListArray.from_arrays(
                pa.array(np.arange(0, (len(rows) + 1) * n, n), pa.int32()), np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys, pa.binary()), longs(bands, BANDS), longs(packed, SIGNATURE)],
                ["doc_id", "n_shingles", "set_key", "bands", "signature"])
    return run


def _alike(least: float):
    """Links between signatures of one task that may reach the similarity ``least``; only
    those that join two trees are returned, so a task gives fewer links than it has rows."""
    # five standard deviations below the wanted similarity
    floor = least - 5 * np.sqrt(0.25 / HASHES) * 0.9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            task, known = table["task"].to_numpy(), table["known"].to_numpy()
            rows = table["signature"].combine_chunks()
            signs = rows.flatten().to_numpy().view(np.uint64).reshape(-1, SIGNATURE)
            here = np.arange(len(task))
            first = np.maximum.accumulate(
                np.where(np.concatenate(([True], task[1:] != task[:-1])), here, 0))
            forest = Forest(np.where(known, first, here))

            def meet(left: np.ndarray, right: np.ndarray) -> None:
                roots = forest.roots()
                new = np.flatnonzero(roots[left] != roots[right])
                new = new[estimated_similarity(signs[left[new]], signs[right[new]]) >= floor]
                forest.join(left[new], right[new])

            meet(first, here)
            apart = forest.roots() != first
            at, lag = here[np.isin(first, first[apart]) & (first != here)], 1
            while True:
                at = at[at + lag < len(task)]
                at = at[task[at] == task[at + lag]]
                if not len(at):
                    break
                meet(at, at + lag)
                lag += 1
            yield _found(table, np.array(forest.links, np.int64).reshape(-1, 2),
                         forest.roots() != first)
    return run


def _found(rows: pa.Table, links: np.ndarray, apart: np.ndarray) -> pa.RecordBatch:
    """Links between ``rows``, and the rows ``apart`` from their representative that have yet to
    meet other blocks of their group, with that group and no partner."""
    ids = rows["doc_id"].to_numpy()
    rest = rows.select(["doc_id", "split_group"]).filter(pa.array(apart))
    rest = rest.filter(rest["split_group"].is_valid())
    n = rest.num_rows
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate((ids[links[:, 0]], rest["doc_id"].to_numpy()))),
         pa.concat_arrays([pa.array(ids[links[:, 1]], pa.int64()), pa.nulls(n, pa.int64())]),
         pa.concat_arrays([pa.nulls(len(links), pa.int64()), *rest["split_group"].chunks])],
        ["a", "b", "split_group"])


def link_sets(sets: list[np.ndarray], known: np.ndarray, percent: int
              ) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links between sets with 100 * |intersection| >= percent * |union|, as many as it takes to
    reach each set that can be reached, and the tree of each set, named by its first set.

    ``known`` sets, the first among them, are linked already. One set at a time meets all
    others. Members of the first set's tree take their turns while that gains further members;
    every set outside it takes one. Shingles that many sets hold are counted by one product
    with a table of their owners, the others by going through their few owners.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    ranked = flat[order]
    owner = np.repeat(np.arange(len(sets)), sizes)[order]
    fresh = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    begins = np.flatnonzero(fresh)
    run = np.empty(len(flat), np.int64)
    run[order] = np.cumsum(fresh) - 1
    lengths = np.diff(np.append(begins, len(flat)))
    common = lengths > max(len(sets) / 16, 8)    # so the table has 16 cells a shingle at most
    holds = np.zeros((len(sets), common.sum()), np.float32)
    column = np.cumsum(common) - 1
    held = common[run]
    holds[np.repeat(np.arange(len(sets)), sizes)[held], column[run[held]]] = 1
    starts = np.cumsum(sizes) - sizes
    tree = np.where(known, 0, np.arange(len(sets)))
    waiting = np.ones(len(sets), bool)
    links, gained = [], True
    while waiting.sum() > 1 and (waiting & (tree != 0)).any():
        inside = waiting & (tree == 0)
        i = int(np.argmax(inside if gained and inside.any() else waiting & (tree != 0)))
        waiting[i] = False
        mine = run[starts[i]:starts[i] + sizes[i]]
        rare = mine[~common[mine]]
        shared = (_owners(owner, begins[rare], lengths[rare], len(sets))
                  + (holds @ holds[i]).astype(np.int64))
        hit = np.flatnonzero((shared > 0) & (100 * shared >= percent * (sizes[i] + sizes - shared)))
        trees, at = np.unique(tree[hit], return_index=True)
        other = trees != tree[i]
        links += [(i, int(j)) for j in hit[at[other]]]
        gained = bool(other.any()) and trees[0] == 0
        if other.any():
            tree[np.isin(tree, trees)] = trees[0]
    return links, tree


def _owners(owner: np.ndarray, begins: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """How often each of ``n`` owners stands in the given runs of ``owner``."""
    counts = np.zeros(n, np.int64)
    ends = np.cumsum(lengths)
    low = 0
    while low < len(begins):      # in pieces, as common shingles have many owners
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + 4_000_000)))
        some = lengths[low:high]
        steps = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some)
        counts += np.bincount(owner[np.repeat(begins[low:high], some) + steps], minlength=n)
        low = high
    return counts


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            task, known = table["task"].to_numpy(), table["known"].to_numpy()
            held = table["shingles"].to_pylist()
            cuts = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1], [True])))
            links, apart = [], np.zeros(len(task), bool)
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if b - a > 1:
                    sets = [np.frombuffer(x, np.uint64) for x in held[a:b]]
                    found, tree = link_sets(sets, known[a:b], percent)
                    links += [(a + i, a + j) for i, j in found]
                    apart[a:b] = tree != 0
            yield _found(table, np.array(links, np.int64).reshape(-1, 2), apart)
    return run


def _shingles_of(k: int, wanted: IdFilter):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_hashes()
        for batch in text_slices(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(wanted.may_hold(ids)))
            if batch.num_rows:
                words = [t.lower().split() for t in utf8(batch.column("text"))]
                flat = hash_words(table, [x for w in words for x in w])
                sets = shingle_sets(flat, np.array([len(w) for w in words]), k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["doc_id", "shingles"])
    return run


def links_in_groups(rows: DataFrame, group: str, weight: Column, limit: int, compare: Callable
                    ) -> DataFrame:
    """Links (a, b) that ``compare`` finds between ``rows(doc_id, group, ...)`` of one group.

    A group that weighs more than ``limit`` is cut into blocks, and its representative, the least
    doc_id, joins each of them. Rows of a block that are linked with it, directly or not, need no
    further links to each other; only the rows apart from it meet the other blocks. So a
    large group of alike rows takes work in line with its size, and no link is lost.
    """
    def compared(placed: DataFrame, split_group: Column) -> DataFrame:
        return (placed.withColumn("task", F.xxhash64(group, "at"))
                .withColumn("split_group", split_group)
                .drop(group, "blocks", "first", "mine", "at", "parts", "part")
                .repartition("task").sortWithinPartitions("task", F.desc("known"))
                .mapInArrow(compare, "a long, b long, split_group long"))

    pieces = F.ceil(F.sum(weight) / limit).cast("int")
    sizes = (rows.groupBy(group).agg(pieces.alias("blocks"), F.min("doc_id").alias("first"),
                                     F.count("*").alias("members"))
             .where("members > 1").drop("members"))
    placed = rows.join(sizes, group).withColumn(
        "mine", F.expr("cast(pmod(xxhash64(doc_id, 7), blocks) as int)"))
    met = stored(compared(
        placed.withColumn("known", F.expr("doc_id = first"))
        .withColumn("at", F.expr("explode(if(known, sequence(0, blocks - 1), array(mine)))")),
        F.expr(f"if(blocks > 1, `{group}`, null)")), "links-in-blocks")

    rest = met.where("b is null").select(F.col("split_group").alias(group), F.col("a").alias("doc_id"),
                                         F.lit(False).alias("known"))
    again = (placed.where("blocks > 1").join(rest, [group, "doc_id"], "left")
             .withColumn("known", F.coalesce("known", F.lit(True))))
    parts = again.where("not known").groupBy(group).agg(pieces.alias("parts"))
    # every block stays where it is, once for each part of the rest; the rest visits other blocks
    again = (again.join(parts, group)
             .withColumn("part", F.expr("cast(pmod(xxhash64(doc_id, 11), parts) as int)"))
             .withColumn("at", F.explode(F.expr(
                 "concat(transform(sequence(0, parts - 1), p -> struct(mine as block, p as part)),"
                 " transform(filter(sequence(0, blocks - 1), b -> b != mine and not known),"
                 " b -> struct(b as block, part as part)))"))))
    return met.where("b is not null").select("a", "b").union(
        compared(again, F.lit(None).cast("long")).select("a", "b"))


def near_duplicates(documents: DataFrame, similarity_percent: int = 75, words: int = WORDS
                    ) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents(doc_id, text)``.

    Two documents are linked when 100 * |intersection| >= similarity_percent * |union| of
    their shingle sets; ``component_id`` is the least doc_id reachable over links. Null and
    empty texts and texts without words have no shingles and are linked with nothing. Rows
    with a null doc_id come back unlinked; repeated rows come back repeated. Bands find a
    pair at 75 percent with a probability above 0.99999.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = stored(docs.mapInArrow(
        _features(words), "doc_id long, n_shingles long, set_key binary, bands array<long>, "
                          "signature array<long>"), "shingle-features")
    classes = features.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("class_id"))
    first = features.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id",
                          "left_semi").dropDuplicates(["doc_id"])
    banded = first.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = stored(banded.join(shared, "band", "left_semi")
                     .join(first.select("doc_id", "signature"), "doc_id"), "shared-bands")
    maybe = links_in_groups(members, "band", F.lit(1), GROUP_ROWS // 2,
                            _alike(similarity_percent / 100))
    groups = connected_components(maybe).withColumnsRenamed({"id": "doc_id", "component": "group"})
    groups = stored(groups, "candidate-groups")
    sets = (docs.where("doc_id is not null").mapInArrow(_shingles_of(words, IdFilter.of(groups, "doc_id")),
                            "doc_id long, shingles binary")
            .join(groups, "doc_id").dropDuplicates(["doc_id"]))
    links = links_in_groups(stored(sets, "candidate-sets"), "group", F.length("shingles") / 8,
                            GROUP_SHINGLES // 2, _confirmed(similarity_percent))
    linked = connected_components(links).withColumnsRenamed({"id": "class_id"})
    of_class = classes.join(linked, "class_id", "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component_id"))
    return (features.select("doc_id", "n_shingles", "set_key").join(of_class, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
