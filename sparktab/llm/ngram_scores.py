"""Log probabilities of texts under a smoothed n-gram model held in Elias-Fano tries.

The corpus is cut into blocks of texts. Every block asks for the corpus-wide counts of its own
words, word pairs and triples, which are summed in ranges of their hashes, so no task ever holds
the whole model. From the answers each block builds the part of the trie that its texts can reach:
rising pointers and successors in Elias-Fano levels and quantised probabilities, memory-mapped.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import compress, decompress

from sparktab.llm.batches import (hash_words, shuffles_deleted, stored, text_slices, utf8,
                                  whole_groups, word_hashes)
from sparktab.llm.elias_fano import EliasFano, mapped

BLOCK_BYTES = 6 << 20
BLOCKS_PER_RANGE = 1    # what a range holds is summed at once in one task
STEP = 1 / 2048         # of a quantised log10 probability
END = b" "              # no word, as words have no white space
PAIR_BYTES, ID_BYTES, COUNT_BYTES = 6, 3, 4
MIX = np.uint64(0x9E3779B97F4A7C15)


def _packed(values: np.ndarray, size: int) -> bytes:
    """The ``size`` low bytes of whole numbers, all first bytes before all second ones: the last
    bytes are mostly zero, which compresses well."""
    return compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes())


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(decompress(data), np.uint8).reshape(size, -1)
    wide = np.zeros((planes.shape[1], 8), np.uint8)
    wide[:, :size] = planes.T
    return wide.view(np.uint64).ravel()


def _steps(rising: np.ndarray, size: int) -> bytes:
    return _packed(np.diff(rising, prepend=np.uint64(0)), size)


def _from_steps(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(_unpacked(data, size), dtype=np.uint64)


def _level(parent: np.ndarray, child: np.ndarray, parents: int) -> tuple[EliasFano, EliasFano]:
    """Pointers and successors of a level whose (parent, child) pairs rise."""
    width = np.zeros(parents + 1, np.int64)
    width[parent + 1] = child + 1       # the last child of a parent is its largest
    starts = np.cumsum(width)
    limit = int(starts[-1]) + 1
    return EliasFano(starts, limit), EliasFano(starts[parent] + child, limit)


def _find(starts: np.ndarray, successors: EliasFano, parent: np.ndarray, child: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray]:
    """The place of each child of a parent in its level, and whether it is there."""
    at = starts[parent] + child
    inside = at < starts[parent + 1]
    place, found = successors.successor(np.where(inside, at, 0))
    return place, found & inside


class NgramTrie:
    """Words on the first level, the successors of each on the second, those of pairs on the third.

    A successor is stored as its id on top of its context's pointer, which makes the whole level
    rise; pointers rise too. On the third level the id is the successor's place among the
    successors of the word before it, a much smaller number. Probabilities are log10 values in
    steps of ``STEP``.
    """

    def __init__(self, word: np.ndarray, back_off: np.ndarray, context: np.ndarray,
                 successor: np.ndarray, pair: np.ndarray, pair_back_off: float,
                 pair_context: np.ndarray, pair_successor: np.ndarray, triple: np.ndarray):
        """``context`` and ``successor`` list the pairs in rising order, ``pair`` their log10
        probabilities, ``word`` those of single words, ``back_off`` the log10 weight of these
        after each context. ``pair_context`` and ``pair_successor`` list the triples in rising
        order, as the places of their first and last two words among the pairs, ``triple`` their
        log10 probabilities, ``pair_back_off`` the log10 weight of pairs after a known pair."""
        self.pairs = _level(context, successor, len(word))
        first = np.searchsorted(context, context)       # of each pair's siblings
        self.triples = _level(pair_context, pair_successor - first[pair_successor], len(pair))
        code = lambda p: mapped(np.minimum(np.round(-p / STEP), 65535).astype(np.uint16))
        self.word, self.back_off, self.pair, self.triple = map(code, (word, back_off, pair, triple))
        self.pair_back_off = round(-pair_back_off / STEP)

    def score(self, context: np.ndarray, word: np.ndarray, starts: np.ndarray, first: np.ndarray,
              which: np.ndarray) -> np.ndarray:
        """log10 probability of each word of running text after its context. The words at
        ``starts`` begin a text and have no context before that one. ``first`` and ``which`` are
        the places of the distinct pairs of context and word, and the pair of each word."""
        pointers, successors = self.pairs
        begin = pointers[np.arange(pointers.n)]
        place, found = (x[which] for x in _find(begin, successors, context[first], word[first]))
        code = self.back_off[context].astype(np.int64) + self.word[word]
        code[found] = self.pair[place[found]]
        known = np.concatenate(([False], found[:-1]))   # the pair before the word
        known[starts] = False
        code[known] += self.pair_back_off
        at = np.flatnonzero(known & found)
        first, _ = successors.successor(begin[:-1])     # of the successors of each word
        pointers, successors = self.triples
        deep, there = _find(pointers[np.arange(pointers.n)], successors, place[at - 1],
                            place[at] - first[context[at]])
        code[at[there]] = self.triple[deep[there]]
        return -STEP * code


def _mixed(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (before ^ (before >> np.uint64(31))) * MIX + word
    return ((mixed ^ (mixed >> np.uint64(29))) * MIX) >> np.uint64(64 - 8 * PAIR_BYTES)


def _contexts(ids: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Contexts of all tokens, a hash of each with its token, the tokens that do not begin a text,
    and a hash of each of these with the two before it. The end of one text is the context of the
    next one's first word."""
    context = np.concatenate((ids[-1:], ids[:-1]))
    pairs = _mixed(words[context], words[ids])
    later = np.ones(len(ids), bool)
    later[np.cumsum(counts) - counts] = False
    later = np.flatnonzero(later)
    return context, pairs, later, _mixed(pairs[later - 1] * MIX, words[ids[later]])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = word_hashes()
    for batch in text_slices(batches, limit=BLOCK_BYTES):
        texts = [[*t.lower().split(), END] for t in utf8(batch.column("text"))]
        counts = np.array([len(t) for t in texts])
        words, ids = np.unique(hash_words(table, [w for t in texts for w in t]),
                               return_inverse=True)
        one = lambda x: pa.array([x], pa.binary())
        whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
        yield pa.RecordBatch.from_arrays(
            [pa.array([int.from_bytes(os.urandom(8), "little") >> 1]),
             whole(batch.column("doc_id")), whole(batch.column("training")),
             whole(pa.array(counts)), one(_packed(ids, ID_BYTES)), one(_steps(words, 8))],
            ["block", "doc_id", "training", "n_tokens", "ids", "words"])


def _tokens(row: dict) -> tuple[np.ndarray, ...]:
    """Word hashes, token ids, tokens of each text, and which tokens are for training."""
    counts = np.array(row["n_tokens"])
    return (_from_steps(row["words"], 8), _unpacked(row["ids"], ID_BYTES).astype(np.int64),
            counts, np.repeat(np.array(row["training"], bool), counts))


def _questions(ranges: int):
    """Split the distinct words (range numbers from 0), word pairs (from ``ranges``) and triples
    (from twice that) of every block by hash, with their training counts in the block. Empty parts
    are left out, so there are never more parts than words, pairs and triples."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                words, ids, counts, training = _tokens(row)
                _, pairs, later, triples = _contexts(ids, words, counts)
                out = []
                for kind, (keys, at), used, bits in (
                        (0, (words, ids), training, 64),
                        (1, np.unique(pairs, return_inverse=True), training, 8 * PAIR_BYTES),
                        (2, np.unique(triples, return_inverse=True), training[later],
                         8 * PAIR_BYTES)):
                    seen = np.bincount(at[used], minlength=len(keys))
                    part = ((keys >> np.uint64(bits - 32)) * np.uint64(ranges)) >> np.uint64(32)
                    cuts = np.searchsorted(part, np.arange(ranges + 1))
                    size = bits // 8
                    out += [(kind * ranges + k, row["block"], _steps(keys[a:b], size),
                             _packed(seen[a:b], COUNT_BYTES))
                            for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.binary(),
                                                                pa.binary()))],
                    ["range", "block", "keys", "seen"])
    return run


def _answers(ranges: int):
    """Sum the counts of one range over all blocks and answer each block in its own order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "range"):
            numbers = table["range"].to_numpy()
            for number in np.unique(numbers):
                rows = table.filter(pa.array(numbers == number))
                size = PAIR_BYTES if number >= ranges else 8
                held = [_from_steps(k, size) for k in rows["keys"].to_pylist()]
                keys, place = np.unique(np.concatenate(held), return_inverse=True)
                seen = np.concatenate([_unpacked(n, COUNT_BYTES) for n in rows["seen"].to_pylist()])
                total = np.bincount(place, seen, len(keys)).astype(np.uint32)
                cuts = np.cumsum([len(k) for k in held])[:-1]
                first = np.arange(len(held)) == 0
                yield pa.RecordBatch.from_arrays(
                    [rows["block"].combine_chunks(), pa.array([int(number)] * len(held), pa.int32()),
                     pa.array([_packed(x, COUNT_BYTES) for x in np.split(total[place], cuts)],
                              pa.binary()),
                     *(pa.array(first * int(n)) for n in (total.sum(dtype=np.int64),
                                                          (total > 0).sum(), (total == 1).sum()))],
                    ["block", "range", "counts", "tokens", "types", "singles"])
    return run


def _score(ranges: int, tokens: int, types: int, new_word: float, new_pair: float,
           new_triple: float):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        words, ids, counts, _ = _tokens(row)
        answers = answers.sort_by("range")
        cuts = np.searchsorted(answers["range"].to_numpy(), np.arange(4) * ranges)
        held = [_unpacked(n, COUNT_BYTES).astype(np.uint32) for n in answers["counts"].to_pylist()]
        none = [np.zeros(0, np.uint32)]     # texts of one token have no triples
        known, together, thrice = (np.concatenate(none + held[a:b]).astype(np.int64)
                                   for a, b in zip(cuts, cuts[1:]))
        context, key, later, triple_key = _contexts(ids, words, counts)

        single = np.where(known > 0, (1 - new_word) * known / max(tokens, 1), new_word)
        _, distinct, which = np.unique(key, return_index=True, return_inverse=True)
        first, order = distinct, np.flatnonzero(together)
        order = order[np.argsort(context[first[order]] * len(words) + ids[first[order]])]
        place = np.zeros(len(first), np.int64)      # of each known pair in the trie
        place[order] = np.arange(len(order))
        place = place[which]
        first, together = first[order], together[order]
        before, after = context[first], ids[first]
        pair = np.minimum((1 - new_pair) * together / known[before] + new_pair * single[after], 1.0)

        _, first = np.unique(triple_key, return_index=True)
        first, thrice = later[first[thrice > 0]], thrice[thrice > 0]
        order = np.lexsort((place[first], place[first - 1]))
        first, thrice = first[order], thrice[order]
        head, tail = place[first - 1], place[first]
        triple = (1 - new_triple) * thrice / together[head] + new_triple * pair[tail]
        trie = NgramTrie(np.log10(single), np.where(known > 0, np.log10(new_pair), 0.0), before,
                         after, np.log10(pair), np.log10(new_triple), head, tail,
                         np.log10(np.minimum(triple, 1.0)))
        base = np.log10((known + 0.5) / (tokens + 0.5 * (types + 1)))
        starts = np.cumsum(counts) - counts
        total = lambda x: np.add.reduceat(x, starts)
        return pa.table([blocks["doc_id"].combine_chunks().flatten(), pa.array(counts),
                         pa.array(total((known > 0)[ids].astype(np.int64))),
                         pa.array(np.full(len(counts), tokens)), pa.array(total(base[ids])),
                         pa.array(total(trie.score(context, ids, starts, distinct, which)))],
                        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of
    ``documents(doc_id, text, training)``.

    The model learns from the rows where ``training`` holds. Tokens are words between white space
    with ASCII letters in lower case, and an end after each text. ``base_score`` sums log10 of
    (count + 0.5) / (all + 0.5 * (distinct + 1)); ``score`` is the model's log10 probability: words
    given the two words before, mixed with words given the one before, these with single words,
    and single words with the chance of a new one, each by how often its kind occurs only once in
    training. A text's first word has only the end before it as context. ``n_known`` counts tokens seen in training,
    ``train_tokens`` all tokens of it. A null text counts as empty; repeated rows count again.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    blocks = stored(rows.mapInArrow(
        _blocks, f"block long, doc_id array<{kind}>, training array<boolean>, "
                 "n_tokens array<long>, ids binary, words binary"), "text-blocks")
    ranges = max(8, -(-blocks.count() // BLOCKS_PER_RANGE))
    with shuffles_deleted(documents.sparkSession):      # once the questions are answered
        answers = stored(
            blocks.mapInArrow(_questions(ranges), "range int, block long, keys binary, seen binary")
            .repartition(3 * ranges, "range").sortWithinPartitions("range")
            .mapInArrow(_answers(ranges), "block long, range int, counts binary, tokens long, "
                                          "types long, singles long"), "corpus-counts")
    sums = {r["kind"]: r for r in answers.groupBy(F.expr(f"range div {ranges}").alias("kind")).agg(
        *(F.sum(c).alias(c) for c in ("tokens", "types", "singles"))).collect()}
    tokens = sums[0]["tokens"] if sums else 0
    types = sums[0]["types"] if sums else 0

    def new(kind: int) -> float:
        """The share of tokens that occur once estimates the chance that the next one is new."""
        seen = sums[kind]["tokens"] if kind in sums else 0
        return min(max(sums[kind]["singles"], 0.5) / seen, 1 - 1e-6) if seen else 1.0

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(ranges, tokens, types, *map(new, range(3))),
        f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, "
        "score double")
