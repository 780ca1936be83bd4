"""Token counts of long texts by a finite-state transducer compiled from a BPE tokenizer.

Byte-pair encoding joins symbols all over a word, yet how many tokens a word has can be counted
from left to right. Each byte moves a deterministic transducer to its next state, and each
transition is annotated with how many tokens the text so far gains (or loses, when tokens merge).
A state holds what later tokens can still depend on, so there are few of them; they are compiled
when a text first needs them.

Texts are read in many chunks side by side. A chunk maps the state that it is entered in to the
state that it is left in. All chunks first start at the beginning of a word. Their maps are then
composed from left to right: a chunk that is really entered in another state is read again from
there, but only until it joins the path already taken, which is soon after its first word end.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sparktab.llm.batches import WordTable, text_slices, utf8

WORD_END = "</w>"
#: How tokenizer files of this kind cut normalised text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTER, NUMBER, OTHER, SPACE, UNSEEN = range(5)
#: How the library cuts "a", the character and "!": lengths of the pieces tell what it is.
KINDS = {(2, 1): LETTER, (1, 1, 1): NUMBER, (1, 2): OTHER, (1, 1): SPACE}
PIECE_CHARS = 1 << 20
CHUNK, RUN = 128, 1 << 19
SLOTS = 1 << 21     # a run adds less than half of them, and none begins with more than half in use
MIX = np.uint64(0x9E3779B97F4A7C15)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: visible characters stand for
    themselves, the others are numbered from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class CountingTransducer:
    """(state, symbol) -> (next state, tokens gained). A symbol is a byte, plus 256 if it ends its
    word; state 0 is the beginning of a word."""

    def __init__(self, merges: list[list[str]], vocabulary: dict[str, int]):
        self.turn = {tuple(pair): n for n, pair in enumerate(merges)}
        self.tokens = {t: t for t in vocabulary}
        self.beginnings = {b: b for t in vocabulary for word in [t.removesuffix(WORD_END)]
                           for b in (word[:n] for n in range(len(word)))}
        self.letters = byte_letters()
        self.fits = WordTable(self._fit)
        self.forget()

    def forget(self) -> None:
        """Start without compiled states."""
        self.states = [(("", None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves = np.full((SLOTS, 2), -1, np.int64)
        self.known = 0

    def _fit(self, pair: tuple[str | None, str]) -> bool:
        """Whether two neighbours, split into symbols and merged anew, come out as they are."""
        whole = [t for t in pair if t]
        parts = [*"".join(whole).removesuffix(WORD_END)]
        if whole[-1].endswith(WORD_END):
            parts[-1] += WORD_END
        none = len(self.turn)
        while len(parts) > len(whole):
            turn, at = min((self.turn.get(p, none), i) for i, p in enumerate(zip(parts, parts[1:])))
            if turn == none:
                return False
            parts[at:at + 2] = ["".join(parts[at:at + 2])]
        return parts == whole and all(p not in self.turn for p in zip(parts, parts[1:]))

    def _compile(self, key: int) -> tuple[int, int]:
        """A state lists the places where a token that is still to come may begin: the text since
        then, the last token before it and how many tokens more than now the text had there."""
        state, ends, letter = self.states[key >> 9], key & 256, self.letters[key & 255]
        for since, last, more in state:
            token = self.tokens.get(since + letter + (WORD_END if ends else ""))
            if token and self.fits[last, token]:    # true for exactly one place
                gain = more + 1
                break
        if ends:
            return 0, gain
        longer = ((self.beginnings.get(since + letter), last, more - gain)
                  for since, last, more in state)
        after = (*(place for place in longer if place[0]), ("", token, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        return self.numbers[after], gain

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * MIX) >> np.uint64(43)).view(np.int64)

    def _add(self, keys: np.ndarray) -> None:
        for key, slot in zip(keys.tolist(), self._slot(keys).tolist()):
            while self.moves[slot, 0] >= 0:
                slot = (slot + 1) % SLOTS
            after, gain = self._compile(key)
            self.moves[slot] = key, after << 16 | gain + (1 << 15)
            self.known += 1

    def move(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of many paths at once."""
        keys = states << 9 | symbols
        slots = self._slot(keys)
        found = self.moves.take(slots, axis=0)
        left = np.flatnonzero(found[:, 0] != keys)
        while left.size:
            unknown = found[left, 0] < 0
            if unknown.any():
                self._add(np.unique(keys[left[unknown]]))
                slots[left] = self._slot(keys[left])
            else:
                slots[left] = (slots[left] + 1) % SLOTS
            found[left] = self.moves[slots[left]]
            left = left[found[left, 0] != keys[left]]
        return found[:, 1] >> 16, (found[:, 1] & 0xFFFF) - (1 << 15)

    def gains(self, symbols: np.ndarray) -> np.ndarray:
        """Tokens gained at each symbol of a text that begins with a word."""
        out, entry = np.zeros(len(symbols), np.int16), self.states[0]
        for start in range(0, len(symbols), RUN):
            if self.known > SLOTS // 2:
                self.forget()
            if entry not in self.numbers:
                self.numbers[entry] = len(self.states)
                self.states.append(entry)
            part = slice(start, start + RUN)
            out[part], last = self._run(symbols[part], self.numbers[entry])
            entry = self.states[last]
        return out

    def _run(self, symbols: np.ndarray, entry: int) -> tuple[np.ndarray, int]:
        whole = len(symbols) // CHUNK * CHUNK
        chunks = np.ascontiguousarray(symbols[:whole].reshape(-1, CHUNK).T).astype(np.int64)
        gains = np.zeros(chunks.shape, np.int16)
        entered = np.zeros(chunks.shape[1], np.int64)
        left = entered.copy()
        for step, now in enumerate(chunks):
            left, gains[step] = self.move(left, now)
        while True:     # compose: what a chunk is left in is what the next one is entered in
            true = np.concatenate(([entry], left[:-1]))[:len(left)]
            chunk = np.flatnonzero(true != entered)
            if not chunk.size:
                break
            old, new = entered[chunk], true[chunk]
            entered[chunk] = new
            for step in range(CHUNK):
                old, _ = self.move(old, chunks[step, chunk])
                new, gains[step, chunk] = self.move(new, chunks[step, chunk])
                apart = old != new
                chunk, old, new = chunk[apart], old[apart], new[apart]
                if not chunk.size:
                    break
            left[chunk] = new
        state, rest = left[-1:] if whole else np.array([entry]), []
        for symbol in symbols[whole:].astype(np.int64):
            state, gain = self.move(state, np.array([symbol]))
            rest.append(gain)
        return np.concatenate([gains.T.ravel(), *rest]), int(state[0])


class TokenCounter:
    """Counts of the tokens that a lower-casing BPE tokenizer with word ends gives."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        model, cut = file["model"], json.dumps(file["pre_tokenizer"])
        if model.get("end_of_word_suffix") != WORD_END or json.dumps(WORDS) not in cut:
            raise ValueError("only BPE tokenizers that cut text into words with ends can be counted")
        self.library = Tokenizer.from_str(definition)
        self.special = [t["content"] for t in file["added_tokens"]]
        self.transducer = CountingTransducer(model["merges"], model["vocab"])
        self.kind = np.full(0x110000, UNSEEN, np.uint8)
        self.lower = np.arange(0x110000, dtype=np.uint32)

    def _learn(self, codes: np.ndarray) -> None:
        """Ask the library for the lower case and the kind of characters not seen before."""
        for code in np.unique(codes).tolist():
            char = chr(code)
            self.lower[code] = ord(self.library.normalizer.normalize_str(char))
            cut = self.library.pre_tokenizer.pre_tokenize_str(f"a{char}!")
            self.kind[code] = KINDS[tuple(end - start for _, (start, end) in cut)]

    def _plain(self, text: str) -> str:
        """``text`` so that characters can be lower-cased one by one."""
        if text.isascii() or (unicodedata.is_normalized("NFC", text) and "İ" not in text):
            return text
        return self.library.normalizer.normalize_str(text)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; the strings of special tokens count as one token each."""
        special = np.zeros(len(texts), np.int64)
        for mark in self.special:
            special += [t.count(mark) for t in texts]
            texts = [t.replace(mark, " ") for t in texts]
        texts = [self._plain(t) for t in texts]
        codes = np.frombuffer("\n".join([*texts, "\n\n"]).encode("utf-32-le"), np.uint32)
        unseen = self.kind[codes] == UNSEEN
        if unseen.any():
            self._learn(codes[unseen])
        kind, codes = self.kind[codes], self.lower[codes]
        ends = self._word_ends(codes, kind)
        seen = kind != SPACE
        stops = np.cumsum(seen)[np.cumsum([len(t) + 1 for t in texts]) - 1]
        codes, ends = codes[seen], ends[seen]
        data = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
        after = np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))
        symbols = data.astype(np.int16)
        symbols[after[ends] - 1] += 256
        total = np.concatenate(([0], np.cumsum(self.transducer.gains(symbols), dtype=np.int64)))
        total = total[np.concatenate(([0], after))[np.concatenate(([0], stops))]]
        return np.diff(total) + special

    @staticmethod
    def _word_ends(codes: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """Where words end: before another kind of character and after each digit; an apostrophe
        that no other mark precedes takes the letters of a contraction with it."""
        ends = np.append(kind[1:] != kind[:-1], True) | (kind == NUMBER)
        at = np.flatnonzero(codes == ord("'"))
        at = at[(at == 0) | (kind[at - 1] != OTHER)]
        one, two = codes[at + 1], codes[at + 2]
        short = at[np.isin(one, [*map(ord, "stmd")])]
        long = at[np.isin(one << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])]
        ends[short] = ends[long] = False
        ends[short + 1] = ends[long + 2] = True
        return ends


@lru_cache(maxsize=1)
def token_counter(definition: str) -> TokenCounter:
    """The counter of a task's process; what it has compiled serves later tasks too."""
    return TokenCounter(definition)


def pieces(text: str) -> Iterator[str]:
    """Cut a very long text at spaces, which no token crosses, so that memory stays bounded."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        stop = text.find(" ", start + PIECE_CHARS)
        if stop < 0:
            break
        yield text[start:stop]
        start = stop
    yield text[start:]


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``documents(doc_id, text)``.

    ``n_tokens`` is what the tokenizer file's library gives for the whole text without adding
    begin or end tokens; ``n_bytes`` is the text's length in UTF-8. Null and empty texts have
    neither; repeated rows come back repeated, whatever their id. The file is read where the job
    starts and sent to the tasks.
    """
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(definition.value)
        for batch in text_slices(batches, limit=2 * PIECE_CHARS):
            texts = utf8(batch.column("text"))
            counts = np.zeros(len(texts), np.int64)
            whole = [t.decode() for t in texts]
            long = [i for i, t in enumerate(whole) if len(t) > PIECE_CHARS]
            for i in long:
                counts[i] = sum(int(counter.count([p])[0]) for p in pieces(whole[i]))
                whole[i] = ""
            counts += counter.count(whole)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([*map(len, texts)], pa.int64()),
                 pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_tokens long")
