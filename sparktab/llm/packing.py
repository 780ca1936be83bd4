"""Training sequences of one length, packed from documents of any length.

Documents longer than a sequence are cut at its length, losing nothing. Pieces are then packed
longest first, each into the fullest sequence that still has room for it, which a segment tree over
the free room finds in logarithmic time. Every group of rows is packed on its own, so the work needs
no shuffle and a bounded amount of memory.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from sparktab.llm.batches import text_slices, utf8

LENGTH = 2048
# how the vocabulary's makers cut text before merging bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_SPACE = re.compile(r"\s{1000,10000}")


class FreeRoom:
    """Open sequences by the room they have left; finds the least room that is large enough.

    A segment tree over the rooms 0 to ``length`` holds how many sequences lie below each node.
    """

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        node = room + self.size
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``need``."""
        node = need + self.size
        while not self.count[node]:
            while node & 1:             # go up until a branch to the right exists
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        while node:
            self.count[node] -= 1
            node >>= 1
        return self.open[room].pop(), room


def best_fit_decreasing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Items of each sequence, so that no sequence holds more than ``length``."""
    room, packed = FreeRoom(length), []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        found = room.take(size) if size < length else None
        if found:
            sequence, left = found
            packed[sequence].append(item)
        else:
            sequence, left = len(packed), length
            packed.append([item])
        if left > size:
            room.put(sequence, left - size)
    return packed


def pack(documents: list[np.ndarray], length: int, filler: int) -> Iterator[dict]:
    """Packed sequences of the token ids of some documents, as columns of one row each."""
    sizes = np.array([len(d) for d in documents], np.int64)
    pieces = -(-sizes // length)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
    size = np.minimum(length, sizes[owner] - start)
    for items in best_fit_decreasing(size, length):
        ids, positions = np.full(length, filler, np.uint32), np.zeros(length, np.uint32)
        ends = np.cumsum(size[items])
        for item, end in zip(items, ends):
            begin = end - size[item]
            ids[begin:end] = documents[owner[item]][start[item]:start[item] + size[item]]
            positions[begin:end] = np.arange(size[item])
        yield {"documents": owner[items], "offsets": start[items], "ids": ids.tobytes(),
               "lengths": np.concatenate(([0], ends)), "positions": positions.tobytes()}


def parts(text: str) -> Iterator[str]:
    """``text`` with very long white space apart from the rest, in pieces of bounded length: the
    encoder fails on more. The parts joined are the text."""
    at = 0
    for space in LONG_SPACE.finditer(text):
        if at < space.start():
            yield text[at:space.start()]
        yield space[0]
        at = space.end()
    if at < len(text):
        yield text[at:]


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def byte_pair_ids(spark, ranks_file: str) -> tuple[Callable[[str], np.ndarray], int]:
    """A function from text to byte-pair token ids with an end id, and that end id."""
    ranks = Path(ranks_file).read_bytes()
    held, end = spark.sparkContext.broadcast(ranks), len(ranks.splitlines())

    def encode(text: str) -> np.ndarray:
        encoding = _encoding(held.value)
        try:
            return np.append(encoding.encode_to_numpy(text), end)
        except ValueError:      # white space too long for the encoder
            ids = [*map(encoding.encode_to_numpy, parts(text)), [end]]
            return np.concatenate(ids).astype(np.uint32)

    return encode, end


def pack_documents(documents: DataFrame, encode: Callable[[str], np.ndarray], filler: int,
                   length: int = LENGTH) -> DataFrame:
    """Sequences of ``length`` token ids that together hold every token of every document once.

    ``documents(doc_id, text)``; ``encode`` turns a text into ids. Each row is one sequence:
    ``doc_ids`` and ``offsets`` name its segments' documents and where in their tokens they begin,
    ``cumulative_lengths`` starts with 0 and has the end of every segment, ``ids`` and
    ``positions`` are rows of matrices, packed as little-endian unsigned 32-bit integers. Positions
    restart at 0 with each segment; room left at the end is filled with ``filler``. A null text
    counts as empty; repeated rows are packed again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = list(pack([encode(t.decode()) for t in utf8(batch.column("text"))], length,
                             filler))
            cuts = pa.array(np.concatenate(([0], np.cumsum([len(r["documents"]) for r in rows]))),
                            pa.int32())
            members = batch.column("doc_id").take(pa.array(np.concatenate(
                [r["documents"] for r in rows] or [[]]).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(cuts, members),
                 pa.array([r["offsets"] for r in rows], pa.list_(pa.int64())),
                 pa.array([r["lengths"] for r in rows], pa.list_(pa.int64())),
                 pa.array([r["ids"] for r in rows], pa.binary()),
                 pa.array([r["positions"] for r in rows], pa.binary())],
                ["doc_ids", "offsets", "cumulative_lengths", "ids", "positions"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_ids array<{kind}>, offsets array<long>, cumulative_lengths array<long>, "
             "ids binary, positions binary")
