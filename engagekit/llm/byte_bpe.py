"""Byte-level BPE: texts to token ids and back.

Texts are cut into pieces without running a regular expression over them. Every character maps to
one of a few symbols, every symbol to the transition function of a small
automaton, and composing those functions over neighbouring characters, which is
associative, yields the state at all characters at once. Each distinct piece is
merged once and cached.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import itertools
import sys
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Symbols. White space is LAST if a character of another kind follows it; only U+0020 then joins that piece.
LETTER, NUMBER, OTHER, SPACE, LAST_WHITE, LAST_SPACE, SHORT_SUFFIX, LONG_SUFFIX = range(8)
# States: what the piece that is open after a character consists of.
_IN_LETTERS, _IN_NUMBERS, _IN_OTHERS, _AFTER_SPACE, _IN_SPACES, _ONE_MORE, _TWO_MORE, _CLOSED = range(8)

#: (symbol, state) pairs in which the open piece goes on, with the state that follows; all others begin a piece.
_GOES_ON = {
    LETTER: {_IN_LETTERS: _IN_LETTERS, _AFTER_SPACE: _IN_LETTERS, _TWO_MORE: _ONE_MORE, _ONE_MORE: _CLOSED},
    NUMBER: {_IN_NUMBERS: _IN_NUMBERS, _AFTER_SPACE: _IN_NUMBERS},
    OTHER: {_IN_OTHERS: _IN_OTHERS, _AFTER_SPACE: _IN_OTHERS},
    SPACE: {_IN_SPACES: _IN_SPACES},
    LAST_WHITE: {},
    LAST_SPACE: {},
    SHORT_SUFFIX: {_IN_OTHERS: _IN_OTHERS, _AFTER_SPACE: _IN_OTHERS},
    LONG_SUFFIX: {_IN_OTHERS: _IN_OTHERS, _AFTER_SPACE: _IN_OTHERS},
}
_BEGINS = (_IN_LETTERS, _IN_NUMBERS, _IN_OTHERS, _IN_SPACES, _CLOSED, _AFTER_SPACE, _ONE_MORE, _TWO_MORE)

_WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def _character_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE for every code point."""
    table = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    characters = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    single_bytes = {bytes([i]): i for i in range(256)}
    for kind, symbol in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
        # Only what the pattern finds comes back, so the library's own Unicode version decides.
        found = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single_bytes, special_tokens={}).encode_ordinary(characters)
        table[np.frombuffer(bytes(found).decode().encode("utf-32-le"), dtype=np.uint32)] = symbol
    table[_WHITE_SPACE] = SPACE
    return table


@cache
def _transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tables over all composed transition functions, of which there are fewer than 16.

    ``product`` composes two; ``constant`` tells which lead to one state from
    everywhere; ``after`` is the state that each leads to from the start of a text.
    ``begins`` tells for a symbol and the state before it whether a piece begins.
    """
    steps = [tuple(_GOES_ON[s].get(state, _BEGINS[s]) for state in range(8)) for s in range(8)]
    functions = list(steps)
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    for f in functions:
        for step in steps:
            for both in (tuple(step[x] for x in f), tuple(f[x] for x in step)):
                if both not in number:
                    number[both] = len(functions)
                    functions.append(both)
    # Two small numbers share one byte as an index, so that looking up a text's characters stays cheap.
    after = np.array([f[_CLOSED] for f in functions], dtype=np.uint8)
    constant = np.array([len(set(f)) == 1 for f in functions])
    product = np.zeros(256, dtype=np.uint8)
    for (i, f), (j, g) in itertools.product(enumerate(functions), repeat=2):
        product[i << 4 | j] = number[tuple(g[x] for x in f)]
    begins = np.array([state not in _GOES_ON[symbol] for symbol in range(8) for state in range(8)])
    return product, constant, after, begins


def piece_starts(text: str) -> np.ndarray:
    """Character offsets at which the pieces of a text begin."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(points):
        return np.empty(0, dtype=np.int64)
    symbols = np.take(_character_classes(), points)
    last = np.flatnonzero((symbols[:-1] == SPACE) & (symbols[1:] != SPACE))
    symbols[last] = np.where(points[last] == 32, LAST_SPACE, LAST_WHITE)
    for at in np.flatnonzero(points == 39).tolist():
        if text.startswith(("s", "t", "m", "d"), at + 1):
            symbols[at] = SHORT_SUFFIX
        elif text.startswith(("re", "ve", "ll"), at + 1):
            symbols[at] = LONG_SUFFIX
    product, constant, after, begins = _transitions()
    # After k doublings an entry composes the 2^k symbols up to its own; once it is constant, it tells the state.
    composed, span = symbols, 1
    while span < len(points) and not np.take(constant, composed[span - 1 :]).all():
        composed = np.r_[composed[:span], np.take(product, composed[:-span] << 4 | composed[span:])]
        span *= 2
    before = np.r_[np.uint8(_CLOSED), np.take(after, composed[:-1])]
    return np.flatnonzero(np.take(begins, symbols << 3 | before))


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks in a ``.tiktoken`` file, which lies where the job is started."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes texts by a table of merge ranks; the ids of up to ``kept`` pieces are remembered."""

    def __init__(self, ranks: dict[bytes, int], kept: int = 100_000):
        # The pattern takes whatever it is given as one piece: texts arrive here already cut.
        self.merge = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.kept = kept
        self.cache: dict[str, bytes] = {}

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a text, and the offsets of its characters at which pieces begin."""
        starts = piece_starts(text)
        pieces = [text[a:b] for a, b in itertools.pairwise([*starts.tolist(), len(text)])]
        found = list(map(self.cache.get, pieces))
        if None in found:
            found = [self.remembered(piece) if ids is None else ids for piece, ids in zip(pieces, found, strict=True)]
        return np.frombuffer(b"".join(found), dtype=np.int32), starts

    def remembered(self, piece: str) -> bytes:
        """The token ids of a piece as 32-bit integers, kept for the next time if the piece is short."""
        ids = self.cache.get(piece)
        if ids is None:
            ids = array("i", self.merge(piece)).tobytes()
            if len(piece) <= 64:
                if len(self.cache) >= self.kept:
                    self.cache.clear()
                self.cache[piece] = ids
        return ids


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """``struct(ids array<int>, starts array<int>)``: token ids, and the character offset of every piece.

    Null and empty texts have no ids. No string counts as a special token. The
    offsets lead from any piece of a decoded text back to its place.
    """
    encoders: list[Encoder] = []
    shared = _sent_once(ranks)

    @F.arrow_udf("struct<ids: array<int>, starts: array<int>>")
    def encoded(texts: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(Encoder(shared.value))
        ids, starts = _Lists(), _Lists()
        for value in texts:
            for column, row in zip((ids, starts), encoders[0].encode(value.as_py() or ""), strict=True):
                column.append(row)
        return pa.StructArray.from_arrays([ids.array(), starts.array()], ["ids", "starts"])

    return encoded(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for; a null list gives no bytes."""
    shared = _sent_once(ranks)
    tables: list[dict[int, bytes]] = []

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        if not tables:
            tables.append({i: token for token, i in shared.value.items()})
        token = tables[0].__getitem__
        return pa.array([b"".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in lists], pa.binary())

    return decoded(ids)


def _sent_once(ranks: dict[bytes, int]):
    """The rank table, sent to each executor once; its size is that of the vocabulary."""
    return SparkSession.getActiveSession().sparkContext.broadcast(ranks)


class _Lists:
    """A column of integer lists, filled row by row in one buffer."""

    def __init__(self) -> None:
        self.data, self.ends = bytearray(), [0]

    def append(self, row: np.ndarray) -> None:
        self.data += row.astype(np.int32, copy=False).tobytes()
        self.ends.append(len(self.data) // 4)

    def array(self) -> pa.ListArray:
        values = pa.Array.from_buffers(pa.int32(), self.ends[-1], [None, pa.py_buffer(self.data)])
        return pa.ListArray.from_arrays(pa.array(self.ends, pa.int32()), values)
