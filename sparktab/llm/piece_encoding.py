"""Encoding and decoding with a SentencePiece BPE model, without its merge loop.

Merging the best-scored pair again and again gives exactly one result, and a sequence of pieces
is that result if and only if every two neighbours, written together, merge back into
themselves. So the encoder takes the longest piece at each position (found by an Aho-Corasick
automaton), checks it against its left neighbour, tries shorter pieces when they do not fit, and
steps back when none does. A bitfield of positions that cannot be reached keeps this linear.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from sparktab.llm.batches import WordTable, text_slices, utf8

SPACE = "▁"
SEGMENTS_HELD = 250_000


class PieceModel:
    """The pieces of a BPE model file with byte fallback and no text normalisation."""

    def __init__(self, data: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.begin, self.end = model.bos_id(), model.eos_id()
        size = model.get_piece_size()
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                   for i in range(size)]
        pieces = {model.id_to_piece(i): i for i in range(size) if not special[i]}
        self.rank = {p: model.get_score(i) for p, i in pieces.items()}
        self.byte = {int(model.id_to_piece(i)[3:-1], 16): i
                     for i in range(size) if model.is_byte(i)}
        self.surface = [b""] * size
        for p, i in pieces.items():
            self.surface[i] = p.replace(SPACE, " ").encode()
        for b, i in self.byte.items():
            self.surface[i] = bytes([b])
        # pieces that their own merges do not build never occur in an encoding
        self.ids = {p: i for p, i in pieces.items() if len(p) == 1 or self.merged(p) == [p]}
        self.ids_packed = {p: i.to_bytes(4, "little") for p, i in self.ids.items()}
        self.longest = ahocorasick.Automaton()
        for p in self.ids:
            self.longest.add_word(p, p)
        self.longest.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids),
                                None) for p in self.ids}
        self._undo(pieces)
        self.fits = WordTable(self._fit)
        in_longer = {c for p in pieces if len(p) > 1 for c in p}
        alone = re.escape("".join(c for c in map(chr, range(128)) if c not in in_longer))
        self.segments = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]").findall
        self.packed = WordTable(self._pack, SEGMENTS_HELD)

    def _undo(self, pieces: dict[str, int]) -> None:
        """For each piece the place of its merge in the order of merges, and its two parts."""
        scores = Counter(self.rank.values())
        self.tied = {p for p, score in self.rank.items() if scores[score] > 1}
        order = sorted(pieces, key=self.rank.get, reverse=True)
        self.turn = {p: n for n, p in enumerate(order)}
        self.made = {p: (self.turn[p], *self.merged(p, 2)) for p in self.ids if len(p) > 1}

    def _fit(self, pair: tuple[str, str]) -> bool:
        """Whether two neighbours, written together, merge back into themselves.

        Takes back the later of the merges that made the two pieces, one at a time. They do not
        fit if what then touches would have been merged before the merge just taken back.
        """
        left, right = pair
        if left in self.tied or right in self.tied:
            return self.merged(left + right) == [left, right]
        turn, made, before = self.turn, self.made, len(self.turn)
        single = (-1, "", "")
        while True:
            if turn.get(left + right, before) < before:
                return False
            (a, _, inner_left), (b, inner_right, _) = made.get(left, single), made.get(right, single)
            if a > b:
                before, left = a, inner_left
            elif b >= 0:
                # of equal merges the left one comes first
                before, right = b + 1, inner_right
            else:
                return True

    def merged(self, text: str, down_to: int = 1) -> list[str]:
        """The pieces of a short text by merging: best score first, leftmost among equals."""
        parts, rank = list(text), self.rank
        while len(parts) > down_to:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = rank.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``; characters outside the vocabulary stand alone."""
        fits, shorter, find, size = self.fits, self.shorter, self.longest.iter_long, len(text)
        blocked, taken, at, piece = bytearray(size + 1), [], 0, None
        while at < size:
            if piece is None:
                end, piece = next(find(text, at), (-2, ""))
                if end - at + 1 != len(piece):
                    piece = text[at]
            while piece and (blocked[at + len(piece)]
                             or taken and not fits[taken[-1], piece]):
                piece = shorter.get(piece)
            if piece:
                taken.append(piece)
                at += len(piece)
                piece = None
            else:
                blocked[at] = 1
                piece = taken.pop()
                at -= len(piece)
        return taken

    def _pack(self, segment: str) -> bytes:
        known = self.ids_packed
        return b"".join([known.get(p) or b"".join(self.byte[b].to_bytes(4, "little")
                                                  for b in p.encode())
                         for p in self.split(segment)])

    def encode(self, text: str) -> bytes:
        """Piece ids with begin and end, each a little-endian unsigned 32-bit integer."""
        body = map(self.packed.__getitem__,
                   self.segments(SPACE + text.replace(" ", SPACE)) if text else ())
        return b"".join([self.begin.to_bytes(4, "little"), *body, self.end.to_bytes(4, "little")])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids: without the space that encoding put in front; bytes that
        are not valid UTF-8 become replacement characters."""
        found = b"".join(map(self.surface.__getitem__, memoryview(ids).cast("I")))
        return found.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def piece_model(data: bytes) -> PieceModel:
    """The model of a task's process, set up once."""
    return PieceModel(data)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``documents(doc_id, text)``.

    ``ids`` packs the piece ids, begin and end included, as little-endian unsigned 32-bit
    integers; ``decoded`` is the text they stand for. A null text counts as empty and has only
    begin and end. Whole texts are encoded; repeated rows come back repeated. The model file is
    read where the job starts and sent to the tasks.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model.value)
        for batch in text_slices(batches):
            ids = [pieces.encode(t.decode()) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()),
                 pa.array(map(pieces.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids binary, decoded string")
