"""UTF-8 text columns as flat byte and word arrays.

Spark hands text to Python as Arrow string columns, which already are one run
of UTF-8 bytes plus offsets.  These helpers view that run with numpy, so work
on bytes and words takes a few array operations per block of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Space and the control characters from tab to carriage return end a word.
_GAP = np.zeros(256, dtype=bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Block(NamedTuple):
    """Documents ``first`` to ``first + len(offsets) - 2`` of a column."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges and 64-bit hashes of words; document i has the words
    ``bounds[i]`` to ``bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Views of about ``limit`` bytes each; a longer document is a block of
    its own, and nulls count as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        own = offsets[first:last + 1]
        yield Block(first, data[own[0]:own[-1]], own - own[0])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * _M1
    h = (h ^ (h >> np.uint64(27))) * _M2
    return h ^ (h >> np.uint64(31))


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one integer, zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Words between white space, with A-Z lower-cased before hashing."""
    if lower:
        data = _LOWER[data]
    inside = ~_GAP[data]
    n = len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    begin, finish = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1] | edge[1:n]
    finish[:-1] &= ~inside[1:] | edge[1:n]
    start, end = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    return Words(start, end, range_hashes(data, start, end), np.searchsorted(start, offsets))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, eight bytes at a step."""
    view = eights(data)
    length = end - start
    out = mix(length.astype(np.uint64) + np.uint64(1))
    live, at, left = slice(None), start, length
    while len(at):
        out[live] = mix(out[live] ^ (view[at] & _KEEP[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        live = more if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's ``size``-word runs, and the documents' bounds
    in them.  A document with fewer words is one run; without words, none."""
    n = np.diff(w.bounds)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(w.bounds[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    last = np.repeat(w.bounds[1:], runs)
    out = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        at = first + k
        if not len(at):
            break
        out = mix(out + np.where(at < last, w.hash[np.minimum(at, len(w.hash) - 1)], np.uint64(0)))
    return out, bounds
