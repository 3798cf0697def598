"""Byte-level BPE encoding and decoding of text columns.

Texts are split into pieces without a regular expression.  Every code point
gets a symbol from a class table and its right neighbour; each symbol is a
function on the few states that a left-to-right splitter can be in.  Such
functions compose associatively, and all their compositions form a small
table, so the state before every code point comes from a prefix scan over
arrays.  Pieces are then merged pair by pair, lowest rank first, with a cache
of pieces already merged.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from votedelta.llm.textblocks import blocks
from votedelta.session import ship_package

CACHE_PIECES = 100_000
#: Text encoded at a time; the scans need some hundred bytes for each of these.
ENCODE_BYTES = 1 << 19
#: Characters beyond which a piece is merged on its own and not cached.
LONG_PIECE = 64
NO_RANK = 1 << 40
ENCODED = "ids array<int>, byte_offsets array<long>"

# Symbols: a letter, a number, another visible character, white space before
# white space or the end, the last white space before a visible character, the
# same if it is a plain space (it joins what follows), an apostrophe that one
# or two letters complete to a contraction, and the end of a text.
LETTER, NUMBER, OTHER, SPACE, LAST_SPACE, JOINED_SPACE, SHORT, LONG, STOP = range(9)
# States after a code point: the piece is closed, in a run of letters, numbers,
# others or white space, after a joined space, or one or two letters before the
# end of a contraction.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACES, JOINED, ONE_LEFT, TWO_LEFT = range(8)

WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _next_state(state: int, symbol: int) -> int:
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return CLOSED if state == ONE_LEFT else ONE_LEFT
    if symbol in (SHORT, LONG):
        if state in (OTHERS, JOINED):
            return OTHERS
        return ONE_LEFT if symbol == SHORT else TWO_LEFT
    return {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SPACE: SPACES,
            LAST_SPACE: CLOSED, JOINED_SPACE: JOINED, STOP: CLOSED}[symbol]


def _begins(state: int, symbol: int) -> bool:
    """Whether a piece begins at a code point with this symbol."""
    if state in (JOINED, ONE_LEFT, TWO_LEFT):
        return symbol == STOP
    runs = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: OTHERS, LONG: OTHERS, SPACE: SPACES}
    return runs.get(symbol) != state


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, ...]:
    """Class of each code point, function of each symbol, composition of
    functions, the state each leads to from a closed piece, and piece starts."""
    kind = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    for code in range(sys.maxunicode + 1):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kind[code] = LETTER if major == "L" else NUMBER
    kind[WHITE_SPACE] = SPACE
    functions = [tuple(_next_state(s, x) for s in range(8)) for x in range(9)]
    number = {}
    for f in functions:
        number.setdefault(f, len(number))
    symbol_function = np.array([number[f] for f in functions], dtype=np.uint8)
    known = list(number)
    for f in known:  # grows until every composition with a symbol is known
        for g in functions:
            h = tuple(g[s] for s in f)
            if h not in number:
                number[h] = len(number)
                known.append(h)
    compose = np.array([[number.get(tuple(g[s] for s in f), 255) for g in known] for f in known], dtype=np.uint8)
    after = np.array([f[CLOSED] for f in known], dtype=np.uint8)
    begins = np.array([[_begins(s, x) for x in range(9)] for s in range(8)])
    return kind, symbol_function, compose, after, begins


def _scan(functions: np.ndarray, compose: np.ndarray, width: int = 256) -> np.ndarray:
    """Composition of all functions up to each position: within rows of
    ``width`` all at once, then across the rows' totals by the same scan."""
    n = len(functions)
    if n <= width:
        out = functions.copy()
        for i in range(1, n):
            out[i] = compose[out[i - 1], functions[i]]
        return out
    rows = -(-n // width)
    grid = np.zeros(rows * width, dtype=np.uint8)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    for k in range(1, width):
        grid[k] = compose[grid[k - 1], grid[k]]
    before = _scan(grid[-1], compose, width)
    grid[:, 1:] = compose[before[None, :-1], grid[:, 1:]]
    return grid.T.reshape(-1)[:n]


def piece_starts(codes: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Positions at which pieces begin.  ``codes`` holds code points with one
    filler after each text, at ``stops``; fillers begin a piece of their own."""
    kind, symbol_function, compose, after, begins = _tables()
    symbol = kind[codes]
    symbol[stops] = SPACE
    space = np.flatnonzero(symbol == SPACE)
    last = space[:-1][symbol[space[:-1] + 1] != SPACE]  # the final filler has no neighbour
    symbol[last] = np.where(codes[last] == 0x20, JOINED_SPACE, LAST_SPACE)
    symbol[stops] = STOP
    mark = np.flatnonzero(codes == 0x27)
    mark = mark[symbol[mark] == OTHER]
    one = codes[np.minimum(mark + 1, len(codes) - 1)]
    two = codes[np.minimum(mark + 2, len(codes) - 1)]
    text_left = symbol[np.minimum(mark + 1, len(codes) - 1)] != STOP
    text_left_two = text_left & (symbol[np.minimum(mark + 2, len(codes) - 1)] != STOP)
    r, v, e, ell = map(ord, "rvel")
    long = text_left_two & (((one == r) & (two == e)) | ((one == v) & (two == e)) | ((one == ell) & (two == ell)))
    symbol[mark[long]] = LONG
    symbol[mark[text_left & np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    state = after[_scan(symbol_function[symbol], compose)]
    previous = np.concatenate([[CLOSED], state[:-1]])
    return np.flatnonzero(begins[previous, symbol])


class Vocabulary:
    """Ranks of a ``.tiktoken`` file: one base64 token and its rank per line."""

    def __init__(self, lines: bytes):
        pairs = [line.split() for line in lines.splitlines() if line]
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.rank.values()) + 1
        self.token = [b""] * size
        for token, rank in self.rank.items():
            self.token[rank] = token
        self.length = np.array([len(t) for t in self.token], dtype=np.int64)
        self.byte = np.array([self.rank[bytes([b])] for b in range(256)], dtype=np.int64)
        joined = sorted((self.rank[t[:i]] * size + self.rank[t[i:]], r) for t, r in self.rank.items()
                        for i in range(1, len(t)) if t[:i] in self.rank and t[i:] in self.rank)
        self.pair = np.array([*(p for p, _ in joined), 1 << 62], dtype=np.int64)
        self.pair_rank = np.array([*(r for _, r in joined), NO_RANK], dtype=np.int64)
        self.known: dict[str, bytes] = {}
        self.long: list[str] = []

    def ranks_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each two adjacent tokens join to."""
        key = left * len(self.token) + right
        at = np.searchsorted(self.pair, key)
        return np.where(self.pair[at] == key, self.pair_rank[at], NO_RANK)

    def merged(self, pieces: list[str]) -> bytes:
        """Ids of pieces in a row, as packed 32-bit integers; see ``learn``."""
        return b"".join(map(self.known.__getitem__, pieces))

    def learn(self, pieces: list[str]) -> None:
        """Merge the pieces not yet in the cache; a full cache starts anew."""
        new = set(pieces).difference(self.known)
        if len(new) + len(self.known) > CACHE_PIECES:
            self.known.clear()
            new = set(pieces)
        short = []
        for piece in new:
            if len(piece) > LONG_PIECE:
                self.long.append(piece)
                self.known[piece] = np.array(merge(piece.encode(), self.rank), dtype=np.int32).tobytes()
            else:
                short.append(piece)
        if short:
            self.known.update(zip(short, merge_all([p.encode() for p in short], self)))

    def forget_long(self) -> None:
        """Drop long pieces from the cache once their texts are encoded."""
        while self.long:
            self.known.pop(self.long.pop(), None)


def merge_all(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Merge many non-empty pieces at once: in each step every piece joins its
    leftmost pair of lowest rank, until none has a pair left to join."""
    count = np.array([len(p) for p in pieces])
    ids = vocabulary.byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    live = np.arange(len(pieces))
    rank = np.append(vocabulary.ranks_of_pairs(ids[:-1], ids[1:]), NO_RANK)
    out: list[bytes] = [b""] * len(pieces)
    while len(live):
        end = np.cumsum(count)
        begin = end - count
        rank[end - 1] = NO_RANK
        low = np.minimum.reduceat(rank, begin)
        done = low == NO_RANK
        packed = ids.astype(np.int32).tobytes() if done.any() else b""
        for piece, a, b in zip(live[done].tolist(), (begin[done] * 4).tolist(), (end[done] * 4).tolist()):
            out[piece] = packed[a:b]
        hit = np.flatnonzero(rank == np.repeat(np.where(done, -1, low), count))
        owner = np.searchsorted(end, hit, side="right")
        at = hit[np.append(True, owner[1:] != owner[:-1])] if len(hit) else hit
        ids[at] = rank[at]
        keep = np.repeat(~done, count)
        keep[at + 1] = False
        place = np.cumsum(keep) - 1
        at, ids, rank = place[at], ids[keep], rank[keep]
        live, count = live[~done], count[~done] - 1
        if len(live):
            after, before = np.minimum(at + 1, len(ids) - 1), np.maximum(at - 1, 0)
            rank[at] = vocabulary.ranks_of_pairs(ids[at], ids[after])
            rank[before] = np.where(at > 0, vocabulary.ranks_of_pairs(ids[before], ids[at]), rank[before])
    return out


def merge(raw: bytes, rank: dict[bytes, int]) -> list[int]:
    """Merge the adjacent pair of lowest rank, leftmost first, until none is left."""
    n = len(raw)
    # A heap of pairs over a linked list; outdated pairs are skipped.
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank[raw[i:i + 2]], i, i + 2) for i in range(n - 1) if raw[i:i + 2] in rank]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = end[i]
        if not i < j < n or end[j] != stop:
            continue
        end[i], end[j] = stop, -1
        if stop < n:
            before[stop] = i
            if (r := rank.get(raw[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if i and (r := rank.get(raw[before[i]:stop])) is not None:
            heapq.heappush(heap, (r, before[i], stop))
    out, i = [], 0
    while i < n:
        out.append(rank[raw[i:end[i]]])
        i = end[i]
    return out


@lru_cache(maxsize=2)
def _vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def encode_column(texts: pa.Array, vocabulary: Vocabulary, with_offsets: bool = True) -> list[pa.Array]:
    """Token ids of each text, and if wanted the byte offset at which each begins."""
    ids, offsets, counts = [], [], []
    for block in blocks(texts, ENCODE_BYTES):
        raw = block.data.tobytes()
        each = [raw[a:b].decode() for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())]
        joined = "\n".join(each) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        stops = np.cumsum([len(t) + 1 for t in each]) - 1
        begin = piece_starts(codes, stops)
        bounds = np.searchsorted(begin, stops)
        begin = [*begin.tolist(), len(joined)]
        pieces = list(map(joined.__getitem__, map(slice, begin[:-1], begin[1:])))
        vocabulary.learn(pieces)
        first = 0
        for stop in bounds.tolist():
            own = np.frombuffer(vocabulary.merged(pieces[first:stop]), dtype=np.int32)
            first = stop + 1
            ids.append(own)
            if with_offsets:
                length = vocabulary.length[own]
                offsets.append(np.cumsum(length) - length)
            counts.append(len(own))
        vocabulary.forget_long()
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
    columns = [flat, np.concatenate(offsets) if offsets else np.zeros(0, np.int64)][:1 + with_offsets]
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(c)) for c in columns]


def encode(docs: DataFrame, vocabulary: bytes, text_col: str = "text",
           keep: tuple[str, ...] = ("doc_id",), offsets: bool = True) -> DataFrame:
    """Tokens of every whole text: ``keep``, ``ids`` and, unless left out,
    ``byte_offsets`` into the UTF-8 text.

    ``vocabulary`` is the content of a ``.tiktoken`` rank file (under 1 MB).
    Null and empty texts have no tokens.  An empty table gives an empty one;
    repeated rows are encoded each; other columns are not read, so their names
    cannot clash.
    """
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = docs.select(*keep).schema
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        *ENCODED.split(", ")[:1 + offsets]])
    names = keep if text_col in keep else (*keep, text_col)
    at = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(held.value)
        for batch in batches:
            for part in _slices(batch, at):
                made = encode_column(part.column(at), known, offsets)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *made],
                                                 names=[*keep, "ids", "byte_offsets"][:len(keep) + 1 + offsets])
        # Python workers live on for later stages, which need the memory.
        known.known.clear()
        pa.default_memory_pool().release_unused()

    return docs.select(*names).mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch, column: int, limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold a bounded number of bytes in one column."""
    step = max(1, int(batch.num_rows * limit / max(1, batch.column(column).nbytes)))
    for first in range(0, batch.num_rows, step):
        yield batch.slice(first, step)


def decode(encoded: DataFrame, vocabulary: bytes, ids_col: str = "ids",
           keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The bytes that each row's token ids stand for, as ``decoded``.

    Null ids give no bytes.  A row cut within a character keeps its partial
    bytes, which is why the result is binary.
    """
    ship_package(encoded.sparkSession)
    held = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kept = encoded.select(*keep).schema
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "decoded binary"])
    names = keep if ids_col in keep else (*keep, ids_col)
    at = names.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _vocabulary(held.value).token
        for batch in batches:
            for part in _slices(batch, at, 1 << 24):
                ids = part.column(at)
                flat = ids.flatten().to_numpy()
                ends = np.cumsum([0, *(len(x) if x.is_valid else 0 for x in ids)])
                texts = [b"".join(map(token.__getitem__, flat[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], pa.array(texts, pa.binary())],
                                                 names=[*keep, "decoded"])
        pa.default_memory_pool().release_unused()

    return encoded.select(*names).mapInArrow(run, schema)
