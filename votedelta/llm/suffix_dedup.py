"""Removal of long byte strings that occur more than once.

Every window of ``length`` bytes has an anchor: the 32 bytes in it whose hash is
smallest.  Equal windows have equal anchors, so windows are compared only within
an anchor's group.  Neighbouring windows of one anchor are kept as one stretch
of text.  Stretches that occur as a whole more than once need no sorting; for
the others a suffix array tells which windows they share.  Groups too large for
one task are split by the place of the anchor within the windows, which equal
windows share as well.

The array is built in two stages: suffixes smaller than their successor are
sorted directly, and bucket scans put all others in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.llm.tables import stored
from votedelta.llm.textblocks import blocks, eights, mix
from votedelta.session import ship_package

ANCHOR = 32
#: Windows that are sorted at a time; no group has more.
SORT_WINDOWS = 300_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of scaled hashes of eight bytes each, and what takes the
    scale at a place back, so that equal ranges get equal hashes anywhere."""
    power, back = (np.cumprod(np.full(len(data) + 1, x, np.uint64)) for x in (_BASE, _INVERSE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(eights(data)[:len(data)]) * power[:-1])])
    return sums, back


def _range_hash(sums: np.ndarray, back: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return mix((sums[start + size - 7] - sums[start]) * back[start] + size.astype(np.uint64))


def _grams(view: np.ndarray, count: int) -> np.ndarray:
    """Hashes of the first ``count`` runs of 32 bytes."""
    return mix(mix(view[:count] + np.uint64(77) * view[8:count + 8]) ^ (view[16:count + 16] + np.uint64(0x5851F42D4C957F2D) * view[24:count + 24]))


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Document, first window, number of windows, anchor and content hash of each
    stretch of windows with one anchor."""
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    span = length - ANCHOR + 1
    least = _grams(eights(data), len(data) - ANCHOR + 1)
    own, width = least, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[span - width:span - width + n])
    inside = np.zeros(n, bool)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        inside[a:max(a, b - length + 1)] = True
    new = np.ones(n, bool)
    # A window that has just passed its anchor begins a stretch even if the next
    # anchor looks the same; so periodic text meets itself.
    new[1:] = (least[1:] != least[:-1]) | ~inside[:-1] | (own[:n - 1] == least[:-1])
    new[offsets[:-1][offsets[:-1] < n]] = True
    start = np.flatnonzero(new | ~inside)
    count = np.diff(np.append(start, n))[inside[start]]
    start = start[inside[start]]
    sums, back = _hashes(data)
    document = np.searchsorted(offsets, start, side="right") - 1
    return (document, start - offsets[document], count, least[start].astype(np.int64),
            _range_hash(sums, back, start, count + length - 1).astype(np.int64))


def cells(raw: bytes, windows: int, anchor: int, size: int, length: int) -> Iterator[tuple[int, int, int, int]]:
    """First window, number of windows, key and content hash of each part of a
    stretch whose anchor lies at one of ``size`` neighbouring places."""
    data = np.frombuffer(raw, np.uint8)
    sums, back = _hashes(data)
    place = int(np.argmax(_grams(eights(data), len(data) - ANCHOR + 1).view(np.int64) == anchor))
    cell = (place - np.arange(windows)) // size
    start = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    count = np.diff(np.append(start, windows))
    key = mix(np.uint64(anchor & (1 << 64) - 1) + np.uint64(_BASE) * (cell[start] + 1).astype(np.uint64)).view(np.int64)
    content = _range_hash(sums, back, start, count + length - 1).view(np.int64)
    yield from zip(start.tolist(), count.tolist(), key.tolist(), content.tolist())


def suffix_order(text: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """The ``wanted`` places of ``text`` (a mask) in order of the ``length``
    bytes from there on; ``text`` ends with as many zeros."""
    differs = np.flatnonzero(text[:-1] != text[1:])
    rising = text[differs] < text[np.minimum(differs + 1, len(text) - 1)]
    at = np.searchsorted(differs, np.arange(len(text)))
    smaller = np.append(rising, True)[at]  # than the suffix that follows it
    # A suffix that is not smaller is put in place by its successor, so the way
    # to the next smaller one must be there as well.
    kept, places = wanted.copy(), np.flatnonzero(smaller)
    last = np.flatnonzero(wanted & ~np.append(wanted[1:], False))
    way = places[np.searchsorted(places, last)] - last
    kept[np.repeat(last - np.cumsum(way) + way, way) + np.arange(way.sum()) + 1] = True
    raw, direct = text.tobytes(), np.flatnonzero(kept & smaller)
    keys = [raw[i:i + length] for i in direct.tolist()]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)] if keys else direct
    del keys
    ends = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    follows, out = kept & ~smaller, []
    for byte in range(256):
        wave, found = np.concatenate([np.zeros(0, np.int64), *induced[byte]]), []
        while len(wave):
            found.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[follows[wave] & (text[wave] == byte)]
        found.append(direct[ends[byte]:ends[byte + 1]])
        here = np.concatenate(found)
        out.append(here)
        before = here[here > 0] - 1
        before = before[follows[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        for next_byte, part in zip(*_split(text[before], before)):
            induced[next_byte].append(part)
    order = np.concatenate(out)
    return order[wanted[order]]


def _split(keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    if not len(keys):
        return [], []
    cut = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return keys[np.append(0, cut)].tolist(), np.split(values, cut)


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Bytes that each place has in common with the next in order, in steps of
    eight and up to ``length``."""
    view, out = eights(text), np.zeros(max(0, len(order) - 1), np.int64)
    live = np.arange(len(out))
    for at in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        live = live[view[order[live] + at] == view[order[live + 1] + at]]
        out[live] = at + 8
    return out


def repeated_windows(texts: list[bytes], counts: list[int], length: int) -> list[np.ndarray]:
    """For each text, which of its first ``counts`` windows occur elsewhere."""
    joined = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
    begin = np.cumsum([0, *map(len, texts)])
    wanted = np.zeros(len(joined), bool)
    for a, n in zip(begin.tolist(), counts):
        wanted[a:a + n] = True
    order = suffix_order(joined, wanted, length)
    same = common_prefixes(joined, order, length) >= length
    again = np.zeros(len(joined), bool)
    again[order[:-1][same]] = again[order[1:][same]] = True
    return [again[a:a + n] for a, n in zip(begin.tolist(), counts)]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edge[::2], edge[1::2] - edge[::2]


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts
    anywhere else, in the same text or another row's.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and the remaining bytes as ``kept`` for every row of ``docs`` (doc_id,
    text); a null text counts as empty.  Strings are judged on the input and do
    not cross texts.  Rows that repeat an id and text are texts of their own.
    ``length`` is 40 at least.
    """
    ship_package(docs.sparkSession)
    keyed = docs.selectExpr("doc_id", "text", "xxhash64(doc_id, text) as own")
    span = "own long, start long, windows long"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).to_numpy()
            for block in blocks(batch.column(0)):
                document, start, count, anchor, content = stretches(block.data, block.offsets, length)
                yield pa.RecordBatch.from_pydict({"own": own[block.first + document], "start": start, "windows": count, "anchor": anchor, "content": content})

    found = stored(keyed.select("text", "own").mapInArrow(find, f"{span}, anchor long, content long"))
    kinds = stored(found.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.expr("min(struct(own, start, windows)) as at")))
    whole = found.join(stored(kinds.where("n > 1").select("anchor", "content")), ["anchor", "content"]).select("own", "start", "windows")
    mixed = stored(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    wanted = kinds.join(mixed, "anchor").groupBy("at.own").agg(F.expr("collect_list(struct(anchor, at.start, at.windows, n = 1 as alone, kinds)) as parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, text, parts in zip(*batch.columns):
                raw, parts = text.as_py().encode(), parts.as_py()
                for first in range(0, len(parts), 10_000):
                    some = parts[first:first + 10_000]
                    yield pa.RecordBatch.from_pydict({
                        "own": [own.as_py()] * len(some), **{k: [p[k] for p in some] for k in ("start", "windows", "anchor", "alone", "kinds")},
                        "bytes": [raw[p["start"]:p["start"] + p["windows"] + length - 1] for p in some]})

    parts = stored(keyed.dropDuplicates(["own"]).join(wanted, "own").select("own", "text", "parts").mapInArrow(
        cut, f"{span}, anchor long, alone boolean, kinds long, bytes binary"))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, windows, last = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[3] != last and windows > SORT_WINDOWS:
                    yield shared(held)
                    held, windows = [], 0
                held.append(row)
                windows, last = windows + row[2], row[3]
        if held:
            yield shared(held)

    def shared(rows: list[tuple]) -> pa.RecordBatch:
        out: list[list[int]] = [[], [], []]
        for row, flags in zip(rows, repeated_windows([r[5] for r in rows], [r[2] for r in rows], length)):
            if row[4]:
                for at, n in zip(*(x.tolist() for x in _runs(flags))):
                    for column, value in zip(out, (row[0], row[1] + at, n)):
                        column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["own", "start", "windows"])

    columns = ["own", "start", "windows", "anchor", "alone", "bytes"]
    most = SORT_WINDOWS // (length - ANCHOR + 1)
    parts_again, spans = _smaller_groups(parts.where(f"kinds > {most}"), length, SORT_WINDOWS)
    spans = whole.union(spans).union(parts.where(f"kinds <= {most}").select(columns).union(parts_again.select(columns))
                                     .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, span))
    spans = stored(spans.groupBy("own").agg(F.expr("collect_list(struct(start, windows)) as spans")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for text, cuts in zip(batch.column(1), batch.column(2)):
                raw, kept, end, runs = (text.as_py() or "").encode(), [], 0, 0
                for start, stop in sorted((s["start"], s["start"] + s["windows"] + length - 1) for s in cuts.as_py() or ()):
                    if start > end or not runs:
                        kept.append(raw[end:start])
                        runs += 1
                    end = max(end, stop)
                kept = b"".join([*kept, raw[end:]])
                for column, value in zip(out, (len(raw), len(raw) - len(kept), runs, kept)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return keyed.join(spans, "own", "left").select("doc_id", "text", "spans").mapInArrow(
        keep, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary")


def _smaller_groups(parts: DataFrame, length: int, room: int) -> tuple[DataFrame, DataFrame]:
    """Large groups split so that each has ``room`` windows at most, and the spans
    that this alone finds repeated.  One stretch of each kind stays in the groups;
    where every kind is a single window, no two are equal."""
    kind = "own long, start long, windows long, anchor long, alone boolean, content long, bytes binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own, start, windows, anchor, alone, kinds, raw in zip(*(c.to_pylist() for c in batch.columns)):
                for at, n, key, content in cells(raw, windows, anchor, max(1, room // kinds), length):
                    out.append((own, start + at, n, key, alone, content, raw[at:at + n + length - 1]))
            if out:
                types = [pa.int64()] * 4 + [pa.bool_(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=[c.split()[0] for c in kind.split(", ")])

    found = stored(parts.select("own", "start", "windows", "anchor", "alone", "kinds", "bytes").mapInArrow(run, kind))
    kinds = stored(found.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.max("windows").alias("most"), F.expr("min(struct(own, start)) as at")))
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("most").alias("most")).where("kinds > 1 and most > 1").select("anchor")
    first = kinds.join(mixed, "anchor").selectExpr("anchor", "content", "n", "at.own", "at.start")
    groups = found.join(first, ["anchor", "content", "own", "start"]).withColumn("alone", F.expr("alone and n = 1"))
    again = found.where("alone").join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"])
    return groups, again.select("own", "start", "windows")
