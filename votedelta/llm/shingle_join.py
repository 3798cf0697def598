"""Similarity join of documents on word shingles.

Two documents can only be similar if they share one of their first shingles in
an order common to all documents, rare ones first, and if enough shingles follow
it in both.  Documents with the same first shingles and the same number of
shingles form a group.  Pairs of groups are filtered by the places of the
shingles that they share, then expanded, and the whole sets decide.

Large families of near copies are not compared pair by pair.  Each group is
first compared with one pivot for every shared shingle.  Only documents that are
still unconnected after that are compared with each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.llm.components import components
from votedelta.llm.tables import stored
from votedelta.llm.textblocks import blocks, shingles, words
from votedelta.session import ship_package

COUNTER_BITS, CHUNKS = 20, 64
#: Keys of documents up to this number (16 bytes each) are sent to every executor.
SENT_KEYS = 1_000_000


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for block in blocks(texts):
        found, bounds = shingles(words(block.data, block.offsets), size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(found[a:b])


def _fingerprint(hashes: np.ndarray) -> int:
    """One number for a set, by both the sum and a product of its members."""
    with np.errstate(over="ignore"):
        return int((hashes.sum() ^ (hashes * (hashes >> np.uint64(17) | np.uint64(1))).sum() * np.uint64(31)).astype(np.int64))


def _parity(hashes: np.ndarray) -> bytes:
    """A bit for every remainder of the hashes, set if an odd number has it.  Two
    sets differ in at least as many members as their bits do."""
    size = 1 << max(3, (2 * len(hashes)).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint8) & 1, bitorder="little").tobytes()


def _different_bits(left: np.ndarray, right: np.ndarray) -> int:
    """In how many bits two parities differ once the longer one is folded."""
    while len(left) > len(right):
        left = left[:len(left) // 2] ^ left[len(left) // 2:]
    while len(right) > len(left):
        right = right[:len(right) // 2] ^ right[len(right) // 2:]
    return int(np.bitwise_count(left ^ right).sum())


def rarity(docs: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each of 2**20 hash buckets are over all
    documents, as steps on a logarithmic scale."""
    part = (1 << COUNTER_BITS) // CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                found, _ = shingles(words(block.data, block.offsets), size)
                total += np.bincount((found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=1 << COUNTER_BITS)
        yield pa.RecordBatch.from_pydict({"chunk": range(CHUNKS), "counts": [zlib.compress(c.tobytes(), 1) for c in total.reshape(CHUNKS, part)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([
            np.minimum(63, 2 * np.log2(c + 1)).astype(np.uint8).tobytes() for c in total.values()], pa.binary())], names=["chunk", "counts"])

    kind = "chunk long, counts binary"
    rows = docs.select("text").mapInArrow(count, kind).repartition("chunk").mapInArrow(add, kind).collect()
    out = np.zeros((CHUNKS, part), np.uint8)
    for r in rows:
        out[r.chunk] = np.frombuffer(r.counts, np.uint8)
    return out.reshape(-1)


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row of ``docs`` a hash of the text, the number of shingles, the set's
    fingerprint and parity, and its first shingles, as many as two similar sets
    cannot all differ in."""
    level = docs.sparkSession.sparkContext.broadcast(rarity(docs, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, key, bits, first = [], [], [], []
            for own in _sets(batch.column(2), size):
                place = level.value[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64)
                ranked = np.sort(place << np.uint64(57) | own & np.uint64((1 << 57) - 1))
                n.append(len(own))
                key.append(_fingerprint(own))
                bits.append(_parity(own))
                first.append(ranked[:len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0].astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(n, pa.int64()), pa.array(key, pa.int64()), pa.array(bits, pa.binary()),
                                              pa.array(first, pa.list_(pa.int64()))], names=["doc_id", "hash", "n", "own", "bits", "first"])

    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "xxhash64(text) as hash", "text")
    return rows.mapInArrow(run, "doc_id long, hash long, n long, own long, bits binary, first array<long>").withColumn("grp", F.expr("xxhash64(n, first)"))


def _whole_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``own`` and all shingle hashes of the documents in ``wanted`` (id, hash).
    Where rows repeat, each task gives a set once."""
    few = wanted.count() <= SENT_KEYS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = {key: s for s in _sets(batch.column(0), size) if (key := _fingerprint(s)) not in seen}
            seen.update(found)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array([s.tobytes() for s in found.values()], pa.binary())], names=["own", "hashes"])

    rows = docs.select("doc_id", "text").join(F.broadcast(wanted) if few else wanted, F.expr("doc_id <=> id and xxhash64(text) = hash"), "left_semi")
    return stored(rows.select("text").mapInArrow(run, "own long, hashes binary"))


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) but for those whose parities rule a link out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for total, left, right in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint8) for s in (left, right))
                kept.append(_different_bits(x, y) <= total - 2 * -(-percent * total // (100 + percent)))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))

    marks = sets.select("own", "at.n", "at.bits")
    joined = pairs.join(marks.toDF("a", "n_a", "left_bits"), "a").join(marks.toDF("b", "n_b", "right_bits"), "b")
    return joined.selectExpr("a", "b", "n_a + n_b", "left_bits", "right_bits").mapInArrow(run, "a long, b long")


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of distinct sets whose shingles are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                at = np.searchsorted(y, x)
                shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                kept.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))

    pairs = stored(_likely(pairs, sets, percent))
    wanted = pairs.selectExpr("a as own").union(pairs.select("b")).distinct()
    whole = _whole_sets(docs, stored(sets.join(wanted, "own", "left_semi").selectExpr("at.doc_id as id", "at.hash")), size)
    joined = pairs.join(whole.toDF("a", "left_set"), "a").join(whole.toDF("b", "right_set"), "b")
    return stored(joined.select("a", "b", "left_set", "right_set").mapInArrow(run, "a long, b long"))


def _pivots(held: DataFrame) -> DataFrame:
    """The ``pivot`` of every ``token``: of the groups that have it, the one that
    shares its tokens with most others.  In a family of near copies that is the
    text in the middle, which links with more of them than any variant does."""
    shared = held.groupBy("token").agg(F.count("*").alias("groups"))
    weight = held.join(shared, "token").groupBy("grp").agg(F.sum("groups").alias("weight"))
    return held.join(weight, "grp").groupBy("token").agg(F.max_by("grp", F.struct("weight", "grp")).alias("pivot"))


def _meetings(outside: DataFrame, lists: DataFrame, enough: str) -> DataFrame:
    """Pairs (grp, other) of groups that are not connected yet and share one of
    their first shingles, with ``enough`` after it.  The order of shingles is
    common to all groups: where both have the same one just before, they have met
    at that or an earlier one, so a pair is not repeated for each shingle of a run."""
    new = "not coalesce(l.previous = r.previous, false) and (l.low <> r.low or l.low < l.high or r.low < r.high)"
    return outside.alias("l").join(lists.alias("r"), F.expr(f"{enough} and {new}")).selectExpr(
        "least(l.grp, r.grp) as grp", "greatest(l.grp, r.grp) as other")


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``
    (doc_id, text).

    A text's set holds its distinct ``size``-word shingles, with A-Z in lower
    case; a text with fewer words is one shingle.  Two texts link if their sets
    share at least ``percent`` of their union.  The component is the smallest
    doc_id that links lead to, the row's own included.  Null texts and texts
    without words link with nothing.  Rows that repeat a text are one component;
    a null doc_id is never a component's name unless it stands alone.
    """
    ship_package(docs.sparkSession)
    rows = stored(_prefixes(docs, size, percent))
    filled = rows.where("n > 0")
    sets = stored(filled.groupBy("own").agg(F.min("doc_id").alias("doc_id"), F.min("grp").alias("grp"), F.expr("min(struct(doc_id, hash, n, bits)) as at")))
    groups = stored(filled.groupBy("grp").agg(F.min("n").alias("n"), F.any_value("first").alias("first")))
    leaders = stored(sets.groupBy("grp").agg(F.min("own").alias("leader"), F.count("*").alias("members")))

    # Shingles that several groups have among their first, each with one pivot.
    tokens = groups.selectExpr("grp", "n", "posexplode(transform(first, (x, i) -> struct(x as token, get(first, i - 1) as previous))) as (place, at)").select(
        "grp", "n", "place", "at.*")
    held = stored(tokens.join(tokens.groupBy("token").count().where("count > 1").select("token"), "token"))
    held = stored(held.join(_pivots(held), "token"))
    # The first shingle in common and all after it must be enough for a link.
    enough = f"l.token = r.token and l.grp <> r.grp and least(l.n - l.place, r.n - r.place) >= ({percent} * (l.n + r.n) + {99 + percent}) div {100 + percent}"
    near = held.alias("l").join(held.where("grp = pivot").alias("r"), F.expr(enough)).selectExpr("l.grp", "r.grp as pivot").distinct()
    first_pairs = (sets.join(near, "grp").join(leaders.selectExpr("grp as pivot", "leader"), "pivot").selectExpr("own as a", "leader as b")
                   .union(sets.join(leaders.where("members > 1"), "grp").where("own <> leader").select("own", "leader")))
    roots = components(_links(docs, sets, first_pairs, size, percent)).toDF("own", "root")

    # Groups count as connected if all their members have one root.  A pair that is
    # not has a member outside the pivot's root.
    members = stored(sets.join(roots, "own", "left").selectExpr("grp", "own", "coalesce(root, own) as root"))
    spread = members.groupBy("grp").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    lists = stored(held.join(spread, "grp"))
    outside = lists.join(lists.where("grp = pivot").selectExpr("token", "low as main"), "token").where("low < high or low <> main")
    open_groups = _meetings(outside, lists, enough).distinct()
    alone = members.join(spread.where("low < high"), "grp")
    rest = (open_groups.join(members, "grp").join(members.selectExpr("grp as other", "own as b", "root as root_b"), "other").where("root <> root_b").selectExpr("own as a", "b")
            .union(alone.where("root <> low").alias("l").join(alone.alias("r"), F.expr("l.grp = r.grp and l.root <> r.root")).selectExpr("l.own", "r.own")))
    again = _links(docs, sets, rest.selectExpr("least(a, b) as a", "greatest(a, b) as b").distinct(), size, percent)
    bridges = (again.join(members.selectExpr("own as a", "root as root_a"), "a").join(members.selectExpr("own as b", "root as root_b"), "b")
               .selectExpr("root_a as a", "root_b as b"))
    higher = components(bridges).toDF("root", "top")
    named = members.join(higher, "root", "left").selectExpr("own", "coalesce(top, root) as top").join(sets.select("own", "doc_id"), "own")
    names = named.groupBy("top").agg(F.min("doc_id").alias("component_id"))
    classes = stored(named.join(names, "top").select("own", "component_id"))
    return rows.select("doc_id", "n", "own").join(classes, "own", "left").selectExpr(
        "doc_id", "n as n_shingles", "if(n > 0, component_id, doc_id) as component_id")
