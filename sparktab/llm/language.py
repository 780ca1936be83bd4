"""The language of every word of code-switched text, by a linear-chain conditional random field.

A word is described by its affixes, its character n-grams and itself (the lexicon); learned
transitions say how likely one language follows another. Forward-backward gives every word a
probability for each language given the whole text, and a document's language is the one with
the largest share of its words.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparktab.llm.batches import schema_with, text_slices, utf8
from sparktab.llm.samples import bounded_sample, fit_in_one_task

SLOTS = 1 << 16
SAMPLE_PER_LANGUAGE, WORDS_PER_LANGUAGE = 400, 40_000
PASSES, RATE, SEQUENCE, BATCH = 4, 0.3, 32, 64
BLOCK = 32
UNKNOWN = "und"
WORDS = re.compile(r"[^\W\d_]+").findall


def runs_of_letters(text: str) -> list[str]:
    """The words of a text. The pattern lets through a few signs that are no letters, such as
    fractions and raised digits; a pattern that lists them all takes many times as long."""
    found = WORDS(text)
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the features of lower-case words, end to end, and how many each word has.

    They are the character n-grams of two to four signs of the word with its ends marked, so
    those at the ends are its affixes, and the word itself.
    """
    codes = np.frombuffer("".join(f"^{w}$$" for w in words).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 3
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - np.arange(len(codes))       # signs up to the word's end
    slots, there = np.zeros((len(codes), 4), np.int64), np.zeros((len(codes), 4), bool)
    gram = codes.astype(np.uint64)
    for n in (2, 3, 4):
        gram = gram[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:]
        mixed = (gram ^ (gram >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        slots[:len(gram), n - 2] = mixed >> np.uint64(48)
        there[:, n - 2] = left >= n
    slots[ends - 1, 3] = [crc32(w.encode()) & (SLOTS - 1) for w in words]
    there[ends - 1, 3] = True
    return slots[there], 3 * lengths - 5


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    if not words:
        return np.zeros((0, weights.shape[1]), weights.dtype)
    slots, counts = features(words)
    return np.add.reduceat(weights[slots], np.cumsum(counts) - counts)


class ScoreTable(dict):
    """Scores of words, worked out once for each distinct word while they fit in ``limit``."""

    def __init__(self, weights: np.ndarray, limit: int = 250_000):
        super().__init__()
        self.weights, self.limit, self.rows = weights, limit, word_scores([], weights)

    def __call__(self, words: list[str]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
            self.rows = self.rows[:0]
        new = list(set(words).difference(self))
        self.update(zip(new, range(len(self), len(self) + len(new))))
        self.rows = np.concatenate([self.rows, word_scores(new, self.weights)])
        return self.rows[np.fromiter(map(self.__getitem__, words), np.int64, len(words))]


@dataclass
class Chain:
    """A trained model: ``weights`` (slot, language) and ``steps`` (language, next language)."""

    languages: list[str]
    weights: np.ndarray
    steps: np.ndarray

    def dumps(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, languages=np.array(self.languages), weights=self.weights.astype(np.float32),
                 steps=self.steps)
        return out.getvalue()

    @classmethod
    def loads(cls, data: bytes) -> Chain:
        with np.load(io.BytesIO(data)) as held:
            return cls(held["languages"].tolist(), held["weights"], held["steps"])


def _unit(m: np.ndarray) -> np.ndarray:
    return m / m.sum(axis=tuple(range(1, m.ndim)), keepdims=True)


def expectations(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the languages of single words and of neighbours, for sequences of equal
    length: ``scores`` is (sequence, place, language)."""
    likely = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(steps - steps.max())
    ahead, behind = likely.copy(), np.ones_like(likely)
    ahead[:, 0] = _unit(ahead[:, 0])
    for t in range(1, scores.shape[1]):
        ahead[:, t] = _unit((ahead[:, t - 1] @ move) * likely[:, t])
    for t in range(scores.shape[1] - 2, -1, -1):
        behind[:, t] = _unit((likely[:, t + 1] * behind[:, t + 1]) @ move.T)
    single = ahead * behind
    pair = ahead[:, :-1, :, None] * move * (likely * behind)[:, 1:, None, :]
    return (single / single.sum(axis=2, keepdims=True),
            pair / pair.sum(axis=(2, 3), keepdims=True))


def marginals(scores: np.ndarray, counts: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probability of every language for every word, by forward-backward over whole texts.

    ``scores`` (word, language) holds the texts end to end, ``counts`` their words. Texts are
    cut into blocks; the product of a block's step matrices carries messages over the block, so
    all blocks of all texts are worked at once and a long text needs few steps in a row.
    """
    size = scores.shape[1]
    blocks = -(-counts // BLOCK)
    total = int(blocks.sum())
    if not total:
        return np.zeros((0, size))
    first = np.cumsum(blocks) - blocks
    text = np.repeat(np.arange(len(counts)), blocks)
    start = (np.cumsum(counts) - counts)[text] + (np.arange(total) - first[text]) * BLOCK
    length = np.minimum(BLOCK, (np.cumsum(counts)[text] - start))
    there = np.arange(BLOCK) < length[:, None]
    at = np.where(there, start[:, None] + np.arange(BLOCK), 0)
    likely = np.exp(scores - scores.max(axis=1, keepdims=True))[at]        # block, place, language
    move = np.exp(steps - steps.max())

    opens = np.zeros(total, bool)
    opens[first[blocks > 0]] = True
    carry = np.broadcast_to(np.eye(size), (total, size, size)).copy()
    carry[~opens] = move
    for t in range(BLOCK):
        on = there[:, t]
        carry[on] = _unit((carry[on] @ move if t else carry[on]) * likely[on, t, None, :])
    # messages into each block, block by block along all texts at once
    ahead, behind = np.ones((total, size)) / size, np.ones((total, size))
    for k in range(1, int(blocks.max())):
        b = first[blocks > k] + k
        ahead[b] = _unit(np.einsum("bi,bij->bj", ahead[b - 1], carry[b - 1]))
    for k in range(int(blocks.max()) - 2, -1, -1):
        b = first[blocks > k + 1] + k
        behind[b] = _unit(np.einsum("bij,bj->bi", carry[b + 1], behind[b + 1]))
    forward = np.empty((total, BLOCK, size))
    for t in range(BLOCK):
        ahead = ahead @ move if t else np.where(opens[:, None], ahead, ahead @ move)
        ahead = _unit(ahead * likely[:, t])
        forward[:, t] = ahead
    for t in range(BLOCK - 1, -1, -1):
        on = there[:, t]
        forward[:, t] = _unit(forward[:, t] * behind)
        behind[on] = _unit((likely[on, t] * behind[on]) @ move.T)
    return forward[there]


def _cuts(slots: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return slots, np.cumsum(counts)[:-1]


def spliced_runs(texts: list[str], labels: list[int], draw: np.random.Generator
                 ) -> tuple[list[str], np.ndarray]:
    """Words and their languages, code-switched: lines of texts in one language each, cut into
    runs of a few words that are put together at random."""
    runs, room = [], dict.fromkeys(labels, WORDS_PER_LANGUAGE)
    for i in draw.permutation(len(texts)):
        for line in texts[i].split("\n"):
            words = runs_of_letters(line.lower())
            while words and room[labels[i]] > 0:
                n = int(draw.integers(4, 25))
                runs.append((words[:n], labels[i]))
                room[labels[i]] -= n
                words = words[n:]
    runs = [runs[i] for i in draw.permutation(len(runs))]
    return ([w for words, _ in runs for w in words],
            np.array([label for words, label in runs for _ in words], np.int64))


def fit_chain(texts: list[str], labels: list[str]) -> Chain:
    """Train on texts that are each in one language, with adaptive gradient steps on the
    likelihood of spliced sequences."""
    languages, draw = sorted(set(labels)), np.random.default_rng(3)
    words, truth = spliced_runs(texts, [languages.index(x) for x in labels], draw)
    if words:       # repeat a tiny sample until it fills a sequence
        times = -(-SEQUENCE // len(words))
        words, truth = words * times, np.tile(truth, times)
    slots = np.split(*_cuts(*features(words))) if words else []
    size = len(languages)
    weights, steps, own = np.zeros((SLOTS, size)), np.zeros((size, size)), np.eye(size)
    seen, seen_steps = np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)
    sequences = len(words) // SEQUENCE
    for _ in range(PASSES if words else 0):
        for chosen in np.array_split(draw.permutation(sequences), -(-sequences // BATCH)):
            at = (chosen[:, None] * SEQUENCE + np.arange(SEQUENCE)).ravel()
            found = [slots[i] for i in at]
            lengths = np.array([len(f) for f in found])
            flat = np.concatenate(found)
            scores = np.add.reduceat(weights[flat], np.cumsum(lengths) - lengths)
            shape = (len(chosen), SEQUENCE, size)
            single, pair = expectations(scores.reshape(shape), steps)
            wanted = own[truth[at]].reshape(shape)
            gap = (single - wanted).reshape(-1, size) / len(at)
            slope = np.stack([np.bincount(flat, np.repeat(gap[:, k], lengths), SLOTS)
                              for k in range(size)], axis=1)
            seen += slope ** 2
            weights -= RATE * slope / np.sqrt(seen)
            slope = (pair - wanted[:, :-1, :, None] * wanted[:, 1:, None, :]).sum((0, 1)) / len(at)
            seen_steps += slope ** 2
            steps -= RATE * slope / np.sqrt(seen_steps)
    return Chain(languages, weights, steps)


def _fit(batches: Iterator[pa.RecordBatch]) -> bytes:
    texts, labels = [], []
    for batch in text_slices(batches):
        texts += [t.decode() for t in utf8(batch.column("text"))]
        labels += batch.column("language").to_pylist()
    return fit_chain(texts, labels).dumps()


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Chain | None:
    """A model learnt from ``labelled(doc_id, text, language)``.

    About ``per_language`` texts of each language are drawn, and up to ``WORDS_PER_LANGUAGE``
    words of them used. Rows without text or language are left out; None if none remains.
    """
    rows = labelled.select("doc_id", "text", "language").dropna()
    model = fit_in_one_task(bounded_sample(rows, "language", "doc_id", per_language), "doc_id",
                            _fit)
    return Chain.loads(model) if model else None


def detect_language(documents: DataFrame, model: Chain | None, column: str = "lang_pred",
                    score: str = "lang_score", known: str | None = None) -> DataFrame:
    """``documents`` with the language of most words of each ``text``, the share of the
    words' probability that it holds (0 to 1). With ``known``, that column gets the share of words
    that are likelier of one language than of all others together.

    Columns of these names are replaced. A text that is null or has no letter, or any text when
    there is no model, is ``UNKNOWN`` with score 0.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)
    more = {column: "string", score: "double"} | ({known: "double"} if known else {})
    plain = documents.drop(*more)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = held.value
        names = np.array([*(chain.languages if chain else []), UNKNOWN], object)
        table = ScoreTable(chain.weights) if chain else None
        for batch in text_slices(batches, limit=2 << 20):
            found = [runs_of_letters(t.decode().lower()) if chain else []
                     for t in utf8(batch.column("text"))]
            counts = np.array([len(w) for w in found])
            best, (share, sure) = np.full(len(found), len(names) - 1), np.zeros((2, len(found)))
            if counts.any():
                chance = marginals(table([w for words in found for w in words]), counts,
                                   chain.steps)
                some = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[some]
                sure[some] = np.add.reduceat(chance.max(axis=1) > 0.5, starts, dtype=float)
                sure[some] /= counts[some]
                parts = np.add.reduceat(chance, starts)
                parts /= counts[some, None]
                best[some], share[some] = parts.argmax(axis=1), parts.max(axis=1)
            added = [pa.array(names[best], pa.string()), pa.array(np.minimum(share, 1.0)),
                     pa.array(sure)][:len(more)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added],
                                             [*batch.schema.names, *more])

    return plain.mapInArrow(run, schema_with(plain, **more))
