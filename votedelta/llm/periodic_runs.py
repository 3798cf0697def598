"""Periodic runs: stretches of words that repeat with a fixed period.

A run that starts at word s with period q has equal words from s and from s + q
on, but different ones before them: a maximal pair.  The tree of the text's
longest common prefixes lists these pairs from the bottom up.  Every interval of
the suffix array keeps its places in one sorted list for each left word, and
only places of different lists are compared when intervals merge.  A pair whose
distance is at most a third of the words in common is a run as it stands.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from votedelta.llm.rows import record_batches
from votedelta.llm.textblocks import Words, blocks, shingles, words
from votedelta.session import ship_package

LEAST_LENGTH, LEAST_TIMES = 6, 4
#: Words that the two places of a run have in common at least.
_COMMON = 5
_TEXT = np.uint64(0x9E3779B97F4A7C15)

#: Start, length and period.
Run = tuple[int, int, int]


def _candidates(w: Words) -> np.ndarray:
    """Word numbers from which a run can go on: five words begin there that the
    text has again, no farther away than the stretch of such places allows."""
    keys, bounds = shingles(w, _COMMON)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = keys + text.astype(np.uint64) * _TEXT
    order = np.argsort(keys, kind="stable")
    gap = np.where(keys[order[1:]] == keys[order[:-1]], np.diff(order), len(keys))
    nearest = np.full(len(keys), len(keys))
    nearest[order[1:]] = gap
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
    again = np.flatnonzero(nearest < len(keys))
    begins = np.append(True, (np.diff(again) > 1) | (np.diff(text[again]) > 0))[:len(again)]
    stretch = np.diff(np.append(np.flatnonzero(begins), len(again)))[np.cumsum(begins) - 1]
    again = again[LEAST_TIMES * nearest[again] <= stretch + _COMMON - 1]
    return again - bounds[text[again]] + w.bounds[text[again]]


def _suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of the symbols from there on, and how many symbols
    each has in common with the one before it.  The last symbol is unique."""
    ranks, width, size = [symbols], 1, len(symbols)
    while True:
        keys = ranks[-1] * (size + 1)
        keys[:-width] += ranks[-1][width:] + 1
        order = np.argsort(keys, kind="stable")
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.append(False, keys[order[1:]] != keys[order[:-1]]))
        if rank[order[-1]] == size - 1:
            break
        ranks.append(rank)
        width *= 2
    common, before, own = np.zeros(size, np.int64), order[:-1], order[1:]
    for rank in reversed(ranks):
        rank = np.append(rank, -1)
        same = rank[np.minimum(before + common[1:], size)] == rank[np.minimum(own + common[1:], size)]
        common[1:] += np.where(same, width, 0)
        width //= 2
    return order, common


class _Interval:
    """Places from which the same words follow, in sorted lists by left word."""

    __slots__ = ("size", "lists")

    def __init__(self, place: int, left: int):
        self.size, self.lists = 1, {left: [place]}

    def near(self, place: int, left: int, furthest: int, lefts: np.ndarray) -> Iterator[int]:
        """Places with another left word, at most ``furthest`` away: the nearest
        of each list, or those at every distance if there are more lists."""
        if len(self.lists) <= 2 * furthest:
            for other, held in self.lists.items():
                if other != left:
                    at = bisect_left(held, place)
                    yield from (x for x in held[max(0, at - 1):at + 1] if abs(x - place) <= furthest)
        else:
            for x in range(max(0, place - furthest), min(len(lefts), place + furthest + 1)):
                held = self.lists.get(int(lefts[x]), []) if lefts[x] != left else []
                at = bisect_left(held, x)
                if at < len(held) and held[at] == x:
                    yield x


def _merge(a: _Interval, b: _Interval, common: int, lefts: np.ndarray, found: dict[tuple[int, int], int]) -> _Interval:
    """Both intervals as one.  Runs between them go to ``found``, the period by
    start and length; a multiple of a period gives the same stretch again."""
    if a.size < b.size:
        a, b = b, a
    furthest = common // (LEAST_TIMES - 1)
    if len(a.lists) > 1 or a.lists.keys() != b.lists.keys():
        for left, places in b.lists.items():
            for place in places:
                for x in a.near(place, left, furthest, lefts):
                    period = abs(x - place)
                    if common + period >= LEAST_LENGTH:
                        run = min(x, place), common + period
                        found[run] = min(period, found.get(run, period))
    for left, places in b.lists.items():
        held = a.lists.setdefault(left, places)
        if held is not places:
            for place in places:
                insort(held, place)
    a.size += b.size
    return a


def find_runs(w: Words) -> list[Run]:
    """All runs in a block of texts, in order; starts count the block's words."""
    active = _candidates(w)
    if not len(active):
        return []
    # Only the words that the suffixes from these places can differ in are sorted.
    text = np.searchsorted(w.bounds, active, side="right") - 1
    change = np.zeros(len(w.hash) + 1, np.int64)
    np.add.at(change, active, 1)
    np.add.at(change, np.minimum(active + _COMMON + 1, w.bounds[text + 1]), -1)
    inside = np.flatnonzero(np.cumsum(change[:-1]))
    text = np.searchsorted(w.bounds, inside, side="right") - 1
    ends = np.append((np.diff(inside) > 1) | (np.diff(text) > 0), True)
    # Each stretch ends with a symbol of its own, and texts have none in common.
    at = np.arange(len(inside)) + np.cumsum(ends) - ends
    symbols = len(inside) + np.arange(len(inside) + int(ends.sum()))
    symbols[at] = np.unique(w.hash[inside] + text.astype(np.uint64) * _TEXT, return_inverse=True)[1]
    origin = np.full(len(symbols), -1)
    origin[at] = inside
    order, common = _suffixes(np.unique(symbols, return_inverse=True)[1].astype(np.int64))

    # A text's first word has no left word, and no other place of the text has none.
    lefts = np.append(np.uint64(0), w.hash[:-1]).view(np.int64)
    lefts[w.bounds[:-1][w.bounds[:-1] < len(lefts)]] = 0
    kept = np.flatnonzero((common >= _COMMON) | np.append(common[1:] >= _COMMON, False))
    places = origin[order[kept]]
    found: dict[tuple[int, int], int] = {}
    waiting: list[tuple[int, _Interval]] = []
    now = _Interval(-1, 0)
    for place, left, shared in [*zip(places.tolist(), lefts[places].tolist(), common[kept].tolist()), (-1, 0, 0)]:
        while waiting and waiting[-1][0] >= max(shared, _COMMON):
            level, held = waiting.pop()
            now = _merge(held, now, level, lefts, found)
        if shared >= _COMMON:
            waiting.append((shared, now))
        now = _Interval(place, left)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(said: list[bytes], runs: list[Run]) -> bytes:
    """The words, joined by spaces, without what a run repeats after its first
    period."""
    if not runs:
        return b" ".join(said)
    dropped = np.zeros(len(said) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return b" ".join(word for word, n in zip(said, np.cumsum(dropped).tolist()) if not n)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length, period) and ``collapsed`` for every row
    of ``docs`` (doc_id, text).

    A run is a stretch of at least six words that repeats a shortest period four
    times or more, and that no neighbouring word extends.  ``start`` is the number
    of its first word, from 0.  Words lie between spaces and the control
    characters from tab to carriage return, and upper case counts.  Runs are in
    order of start and period.  ``collapsed`` holds each run's first period only,
    and one space between words.  A null text has no words.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))),
                        ("collapsed", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for block in blocks(batch.column(1)):
                w = words(block.data, block.offsets, lower=False)
                runs, at, raw = find_runs(w), 0, block.data.tobytes()
                for i, (a, b, first, last) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), w.bounds[:-1].tolist(), w.bounds[1:].tolist())):
                    own = []
                    while at < len(runs) and runs[at][0] < last:
                        own.append((runs[at][0] - first, *runs[at][1:]))
                        at += 1
                    own.sort(key=lambda run: (run[0], run[2]))
                    yield ids[block.first + i], [dict(zip(("start", "length", "period"), run)) for run in own], collapse(raw[a:b].split(), own).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from record_batches(read(batches), schema, 500)

    kind = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, kind)
