"""A trie of conversations that begin with the same turns.

Every node stands for the first turns of one or more conversations.  Its name is
a digest of these turns, so equal beginnings have equal names everywhere, and
tries that tasks build of their own conversations merge by name.

Each task keeps a z-fast trie.  An edge covers the depths between two branches
and is filed under the name at its handle: the depth in it that the largest power
of two divides.  So a conversation of n turns finds the edge where it leaves the
trie in about log n steps.  In the end the edges expand to one node a depth.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.llm.rows import arrow_schema, record_batches, rows
from votedelta.llm.tables import stored
from votedelta.session import ship_package

#: Bytes of a node's name.
NAME = 16
#: A task hands on its trie and begins another one once it holds so many turns.
TURNS_HELD = 500_000


def _handle(top: int, end: int) -> int:
    """The depth below ``top``, down to ``end``, that the largest power of two divides."""
    return end & -1 << (top ^ end).bit_length() - 1


class _Edge:
    """The depths below ``top`` down to ``end`` on one conversation's way, with
    sums over the conversations that end at its last depth or go on from there."""

    __slots__ = ("top", "end", "names", "words", "ending", "passing", "leaves", "smallest", "below")

    def __init__(self, top: int, end: int, names: list[bytes], words: list[int], smallest: int):
        self.top, self.end, self.names, self.words, self.smallest = top, end, names, words, smallest
        self.ending = self.passing = self.leaves = self.below = 0


class ZFastTrie:
    """Conversations as the names of their nodes, from the root on."""

    def __init__(self) -> None:
        self.handles: dict[bytes, _Edge] = {}
        self.begins: dict[bytes, _Edge] = {}
        self.ends: dict[bytes, _Edge] = {}
        self.turns = 0

    def _add(self, edge: _Edge) -> _Edge:
        if edge.end:
            self.handles[edge.names[_handle(edge.top, edge.end)]] = edge
            self.begins[edge.names[edge.top + 1]] = edge
        self.ends[edge.names[edge.end]] = edge
        return edge

    def _exit(self, names: list[bytes], length: int) -> tuple[int, _Edge | None]:
        """Where a conversation leaves the trie: the depth, and the edge if that
        lies on one."""
        low, high = 0, length
        while low < high:
            at = _handle(low, high)
            edge = self.handles.get(names[at])
            if edge is None:
                high = at - 1
            elif edge.end <= length and edge.names[edge.end] == names[edge.end]:
                low = edge.end
            else:
                break
        else:
            edge = self.begins.get(names[low + 1]) if low < length else None
            if edge is None:
                return low, None
        depths = range(edge.top + 1, min(edge.end, length) + 1)
        return edge.top + bisect_left(depths, True, key=lambda d: names[d] != edge.names[d]), edge

    def insert(self, names: list[bytes], words: list[int], length: int, count: int, leaves: int, conv_id: int) -> None:
        """Add the first ``length`` turns of a conversation."""
        if not self.ends:
            self._add(_Edge(-1, 0, names, words, conv_id))
        depth, edge = self._exit(names, length)
        if edge and depth < edge.end:
            del self.handles[edge.names[_handle(edge.top, edge.end)]]
            upper = _Edge(edge.top, depth, edge.names, edge.words, edge.smallest)
            edge.top = depth
            self._add(edge)
            self._add(upper)
        last = self.ends.get(names[length])
        if last is None:
            last = self._add(_Edge(depth, length, names, words, conv_id))
            self.turns += len(names)
        last.ending += count
        last.leaves += leaves
        last.smallest = min(last.smallest, conv_id)

    def expand(self) -> Iterator[tuple]:
        """One row a node: name, parent, depth, words, conversations through it and
        ending there, leaves, smallest id, and words times conversations summed
        over the nodes from there down."""
        for edge in sorted(self.ends.values(), key=lambda e: -e.end):
            edge.passing += edge.ending
            for depth in range(edge.end, edge.top, -1):
                edge.below += edge.passing * edge.words[depth]
                yield (edge.names[depth], edge.names[depth - 1] if depth else None, depth, edge.words[depth], edge.passing,
                       edge.ending if depth == edge.end else 0, edge.leaves, edge.smallest, edge.below)
            if edge.end:
                above = self.ends[edge.names[edge.top]]
                above.passing += edge.passing
                above.leaves += edge.leaves
                above.below += edge.below
                above.smallest = min(above.smallest, edge.smallest)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation the names of its nodes and the words of its turns."""
    text = "coalesce({}, '')"
    said = turns.where("conv_id is not null").selectExpr(
        "cast(conv_id as long) as conv_id", f"""struct(turn, unhex(md5(concat(length({text.format('role')}), ' ', {text.format('role')}, {text.format('text')}))) as digest,
        cast(regexp_count({text.format('text')}, '[^ \\t-\\r]+') as long) as words) as turn""")
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").selectExpr("cast(conv_id as long) as conv_id"), allowMissingColumns=True)
    # Nulls, which stand for conversations without turns, are not collected.
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).selectExpr("conv_id", "turns.digest", "turns.words")
    schema = pa.schema([("conv_id", pa.int64()), ("names", pa.binary()), ("words", pa.list_(pa.int64()))])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def named() -> Iterator[tuple]:
            for conv_id, digests, words in rows(batches):
                names = [bytes(NAME)]
                for digest in digests:
                    names.append(blake2b(names[-1] + digest, digest_size=NAME).digest())
                yield conv_id, b"".join(names), [0, *words]
        yield from record_batches(named(), schema, 1000)

    return stored(whole.mapInArrow(name, "conv_id long, names binary, words array<long>"))


def _merged(paths: DataFrame) -> DataFrame:
    """The nodes of ``paths`` (conv_id, names, words, length, count, leaves) with
    their sums over all tasks."""
    kind = "node binary, parent binary, depth long, words long, passing long, ending long, leaves long, smallest long, below long"
    schema = arrow_schema(kind)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie()
        for batch in batches:
            for conv_id, raw, words, length, count, leaves in rows(iter([batch])):
                trie.insert([raw[i:i + NAME] for i in range(0, len(raw), NAME)], words, length, count, leaves, conv_id)
            if trie.turns > TURNS_HELD:
                yield from record_batches(trie.expand(), schema)
                trie = ZFastTrie()
        yield from record_batches(trie.expand(), schema)

    found = paths.select("conv_id", "names", "words", "length", "count", "leaves").mapInArrow(build, kind)
    return found.groupBy("node", "parent", "depth", "words").agg(
        *(F.sum(c).alias(c) for c in ("passing", "ending", "leaves", "below")), F.min("smallest").alias("smallest"))


def _ends(paths: DataFrame) -> DataFrame:
    """SHA-256 digests of the ids, joined by commas, of the conversations that end
    at each node.  Ids are joined in groups of bounded size first."""
    ids = paths.selectExpr(f"substring(names, -{NAME}, {NAME}) as node", "conv_id", "conv_id div 65536 as part").groupBy("node", "part").agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    kind = "node binary, ends_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for node, parts in groupby(rows(batches), itemgetter(0)):
                total = sha256(next(parts)[2].encode())
                for part in parts:
                    total.update(b"," + part[2].encode())
                yield node, total.hexdigest()
        yield from record_batches(digests(), arrow_schema(kind))

    return ids.repartition("node").sortWithinPartitions("node", "part").mapInArrow(digest, kind)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of a conversation in ``turns``
    (conv_id, turn, role, text), the empty one included.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number
    of turns, ``parent_conv_id`` the same for all turns but the last.  ``n_convs``
    conversations begin so and go on in ``n_children`` ways; ``n_leaves`` different
    ones are no beginning of others.  ``saved_tokens`` counts the words that need
    not be processed again if every node from there down is processed once.
    ``ends_sha256`` digests the ids of the conversations that end there, ascending
    and joined by commas, and ``node`` is the name that equal beginnings share.

    Turns are ordered by number, null first; equal numbers by a digest of role and
    text.  Null roles and texts count as empty, and rows without a conv_id are left
    out.  ``conversations`` (conv_id) may add some without turns.  A task holds one
    conversation's digests, but not its texts, at a time.
    """
    ship_package(turns.sparkSession)
    paths = _paths(turns, conversations)
    length = "cast(size(words) - 1 as long)"
    nodes = stored(_merged(paths.selectExpr("conv_id", "names", "words", f"{length} as length", "1L as count", "0L as leaves")))
    # A conversation owns the nodes where it is the smallest, which are the last on
    # its way; the words before them are saved.  Each leaf has one owner.
    owners = nodes.groupBy(F.col("smallest").alias("conv_id")).agg(F.min("depth").alias("first"), F.max(F.expr("ending = passing")).alias("leaf"))
    again = paths.join(owners, "conv_id", "left").selectExpr("conv_id", "names", "words", f"""inline(filter(array(
        struct(coalesce(first - 1, {length}) as length, 1L as count, 0L as leaves), struct(if(leaf, {length}, -1L) as length, 0L as count, 1L as leaves)),
        x -> x.length >= 0))""")
    sums = _merged(again).selectExpr("node", "below as saved_tokens", "leaves as n_leaves")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.selectExpr("node as parent", "smallest as parent_conv_id")
    return nodes.drop("leaves").join(parents, "parent", "left").join(children, "node", "left").join(sums, "node", "left").join(_ends(paths), "node", "left").selectExpr(
        "smallest as conv_id", "depth", "parent_conv_id", "passing as n_convs", "coalesce(n_children, 0L) as n_children",
        "coalesce(n_leaves, 0L) as n_leaves", "coalesce(saved_tokens, 0L) as saved_tokens", "coalesce(ends_sha256, sha2('', 256)) as ends_sha256", "node")
