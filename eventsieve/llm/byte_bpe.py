"""Byte-level BPE: texts to token ids and back.

A rank file lists every token's bytes with its rank, which is also its id.
Texts are cut by a split pattern; each distinct piece starts as single bytes,
and the neighbours whose joined bytes rank lowest merge until none can.  Token
ids are packed as little-endian unsigned 32-bit integers, the form in which
training shards are stored and mapped into memory.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The vocabulary's split pattern, with white space as Unicode defines it.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: A task remembers between this many pieces and twice as many.
CACHED_PIECES = 65_536

#: Rows returned at a time, so that a task holds the results of few texts.
ROWS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank file: base64 token bytes and rank, one token a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: lowest rank first, leftmost among equals."""
    if piece in ranks:
        return [ranks[piece]]
    ends = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece) - 1))
    queue = [(ranks[p], i, i + 2) for i in range(len(piece) - 1) if (p := piece[i : i + 2]) in ranks]
    heapq.heapify(queue)
    while queue:
        _, start, end = heapq.heappop(queue)
        middle = ends[start]
        if middle == 0 or middle >= end or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < len(piece):
            before[end] = start
            joined = piece[start : ends[end]]
            if joined in ranks:
                heapq.heappush(queue, (ranks[joined], start, ends[end]))
        if start:
            joined = piece[before[start] : end]
            if joined in ranks:
                heapq.heappush(queue, (ranks[joined], before[start], end))
    ids, start = [], 0
    while start < len(piece):
        ids.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return ids


class Pieces(dict):
    """Packed ids of the distinct pieces met lately, merged on first use.

    When full, it sets its pieces aside and takes back those that come up again,
    so frequent pieces stay and memory is bounded.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.older = dict(self)
            self.clear()
        packed = self.older.get(piece)
        if packed is None:
            packed = np.array(merge(piece.encode(), self.ranks), "<u4").tobytes()
        self[piece] = packed
        return packed


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (batch.slice(first, ROWS) for batch in batches for first in range(0, len(batch), ROWS))


def encode(text: str | Column, ranks: dict[bytes, int], pattern: str = PATTERN) -> Column:
    """Packed token ids of a text; a null text has none."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, pieces = regex.compile(pattern).findall, Pieces(ranks)
        for texts in slices(batches):
            yield pa.array([b"".join(map(pieces.__getitem__, split(t.as_py() or ""))) for t in texts], pa.binary())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "binary")(text)


def decode(ids: str | Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed token ids stand for; null reads as no ids."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in ranks.items()}
        for packed in slices(batches):
            rows = (np.frombuffer(p.as_py() or b"", "<u4").tolist() for p in packed)
            yield pa.array([b"".join(map(tokens.__getitem__, row)) for row in rows], pa.binary())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "binary")(ids)
