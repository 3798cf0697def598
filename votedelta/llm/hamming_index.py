"""Nearest neighbours by multi-index hashing.

A learned rotation turns each vector into a binary code, one bit per axis.  The
code is cut into short substrings, and each substring has an index of its own.
Two codes within a Hamming radius must agree within a small radius in at least
one substring (pigeonhole principle), so probing near substring values retrieves
every code within the radius.  What is found is ranked by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from votedelta.session import ship_package

PIECE_BITS = 8
_NEAR = np.array([[int(a ^ b).bit_count() for b in range(256)] for a in range(256)], dtype=np.uint8)
#: Standard deviations of the code distance by which a search radius exceeds
#: the distance expected of the last neighbour found.
MARGIN = 1.8
#: Queries that search a block together, and rows compared with them at a time:
#: these bound the memory of a search.
TOGETHER, ROWS_AT_ONCE = 32, 4000


class Index(NamedTuple):
    """Vectors of one block, their codes, and for each substring the rows in
    order of its value with the place at which each value begins.  ``words``
    holds the codes eight bytes at a time, one column per row, ``longest`` the
    largest norm."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    order: np.ndarray
    begin: np.ndarray
    words: np.ndarray
    longest: float


def learn_rotation(sample: np.ndarray, rounds: int = 20, seed: int = 3) -> np.ndarray:
    """Rotation after which the signs of ``sample`` lose least: alternately take
    the signs and turn the axes towards them."""
    size = sample.shape[1]
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    for _ in range(rounds if len(sample) >= size else 0):
        left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ turn))
        turn = left @ right
    return turn


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Codes as rows of bytes, one byte per substring."""
    return np.packbits(vectors @ rotation > 0, axis=1)


def _words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


def build(ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray) -> Index:
    codes = encode(vectors, rotation)
    order = np.argsort(codes, axis=0, kind="stable").T
    begin = np.stack([np.searchsorted(codes[o, k], np.arange(257)) for k, o in enumerate(order)])
    return Index(ids, vectors, codes, order, begin, np.ascontiguousarray(_words(codes).T), float(np.sqrt((vectors ** 2).sum(axis=1).max())))


def probe(index: Index, codes: np.ndarray, radius: int) -> np.ndarray:
    """Rows that may differ from one of ``codes`` in at most ``radius`` bits:
    those with a near value in at least one substring."""
    each, rest = divmod(radius, codes.shape[1])
    found = np.zeros(len(index.ids), dtype=bool)
    for k, order in enumerate(index.order):
        # If no substring differs in fewer bits than this allows, the sum exceeds the radius.
        reach = each if k <= rest else each - 1
        if reach < 0:
            continue
        near = (_NEAR[codes[:, k]] <= reach).any(axis=0)
        found[order[np.repeat(near, np.diff(index.begin[k]))]] = True
    return np.flatnonzero(found)


def _distances(index: Index, rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Bits in which each of ``codes`` differs from the codes of ``rows``."""
    pairs = zip(index.words[:, rows], _words(codes).T)
    return sum((np.bitwise_count(theirs ^ own[:, None]) for theirs, own in pairs), np.zeros((len(codes), len(rows)), np.int32))


def within(index: Index, code: np.ndarray, radius: int) -> np.ndarray:
    """Rows whose code differs from ``code`` in at most ``radius`` bits."""
    rows = probe(index, code[None], radius)
    return rows[_distances(index, rows, code[None])[0] <= radius]


def _best(index: Index, rows: np.ndarray, rough: np.ndarray, query: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` of ``rows`` by inner product, then by id.  The ``rough``
    products, whose rounding depends on the row's place, only narrow the choice."""
    if len(rows) > k:
        rows = rows[rough >= np.partition(rough, -k)[-k] - slack]
    score = (index.vectors[rows] * query).sum(axis=1)
    order = np.lexsort((index.ids[rows], -score))[:k]
    return rows[order], score[order]


def nearest(index: Index, query_ids: np.ndarray, queries: np.ndarray, codes: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query up to ``k`` rows of largest inner product, with the products.

    A query's radius grows until ``k`` rows are found, and then to where a row
    that is as near as the last of them most likely lies.  The queries probe the
    index together: a row that any of them meets is compared with all of them, in
    one matrix product and only once, however often their radii grow.
    """
    bits = codes.shape[1] * 8
    longest = index.longest * np.sqrt((queries ** 2).sum(axis=1))
    slack = 1e-12 * queries.shape[1] * longest
    radius = np.full(len(codes), bits // 4, np.int32)
    least = np.full(len(codes), -np.inf)
    found = [(np.zeros(0, np.int64), np.zeros(0))] * len(codes)
    # One line per query and one column per probed row, in the order of ``rows``.
    distances, rough = np.empty((len(codes), len(index.ids)), np.int32), np.empty((len(codes), len(index.ids)))
    rows, searching = np.zeros(0, np.int64), list(range(len(codes)))
    while searching:
        new = rows[:0]
        if len(rows) < len(index.ids):
            new = np.setdiff1d(probe(index, codes, int(radius.max())), rows, assume_unique=True)
        for some in np.split(new, range(ROWS_AT_ONCE, len(new), ROWS_AT_ONCE)):
            columns = slice(len(rows), len(rows) + len(some))
            distances[:, columns] = _distances(index, some, codes)
            rough[:, columns] = queries @ index.vectors[some].T
            rows = np.concatenate([rows, some])
        for q in searching.copy():
            near = np.flatnonzero((distances[q, :len(rows)] <= radius[q]) & ~(rough[q, :len(rows)] < least[q] - slack[q]))
            near = near[index.ids[rows[near]] != query_ids[q]]
            found[q] = _best(index, rows[near], rough[q, near], queries[q], k, slack[q])
            score, needed = found[q][1], min(bits, radius[q] + bits // 8)
            if len(score) == k and radius[q] < bits:
                least[q] = score[-1]
                turn = np.arccos(np.clip(score[-1] / longest[q], -1, 1)) / np.pi
                needed = min(bits, int(np.ceil(bits * turn + MARGIN * np.sqrt(bits * turn * (1 - turn)))))
            if needed <= radius[q]:
                searching.remove(q)
            else:
                radius[q] = needed
    return found


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, size)


def _spread(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
    """Distinct rows in ``parts`` blocks by id, once for each block they meet."""
    return rows.dropDuplicates(["id", "v"]).selectExpr(
        "id", "v", f"int(pmod(xxhash64(id), {parts})) as {own}", f"explode(sequence(0, {others - 1})) as {other}")


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
           sample_rows: int = 20_000, block_rows: int = 20_000, query_rows: int = 5_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries`` by inner
    product: ``query_id``, ``rank`` from 1, the found id and ``score``.

    Fewer rows come back if there are fewer.  Ties go to the smaller id, and a
    query's own id is not its neighbour.  The rotation is learned from about
    ``sample_rows`` vectors; every vector is indexed, in blocks of about
    ``block_rows``.  Each block of queries meets each block of vectors.  Vectors
    that are null, zero, of another length than most, or hold null or non-finite
    components take no part.  Of rows that repeat an id and vector, one counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
        if dict(rows.dtypes)["v"] != "array<float>":  # floats stay as they are until compared: they take half the room
            rows = rows.withColumn("v", F.col("v").cast("array<double>"))
        return rows.where(
            "id is not null and v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(v, x -> x <> 0)")

    usable = clean(vectors)
    sizes = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    out = "query_id long, id long, score double"
    if not sizes:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    size, total = sizes[0]["size"], sizes[0]["count"]
    asked = clean(queries).where(F.size("v") == size)
    part = int(min(1.0, sample_rows / total) * 1_000_000)
    sample = usable.where((F.size("v") == size) & (F.expr("pmod(xxhash64(id), 1000000)") < part)).select("v").toArrow()["v"].combine_chunks()
    sample = _matrix(sample, size)
    rotation = learn_rotation(sample / np.sqrt((sample ** 2).sum(axis=1, keepdims=True)))
    rotation = spark.sparkContext.broadcast(np.pad(rotation, ((0, 0), (0, -size % PIECE_BITS))))
    blocks, query_blocks = -(-total // block_rows), -(-max(1, asked.count()) // query_rows)
    rows = _spread(usable.where(F.size("v") == size), "block", blocks, "query_block", query_blocks)
    asked = _spread(asked, "query_block", query_blocks, "block", blocks)

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            index = build(left["id"].to_numpy(), _matrix(left["v"].combine_chunks(), size), rotation.value)
            asked_vectors = _matrix(right["v"].combine_chunks(), size)
            asked_ids, codes = right["id"].to_numpy(), encode(asked_vectors, rotation.value)
            for at in range(0, len(codes), TOGETHER):
                some = slice(at, at + TOGETHER)
                for own, (near, score) in zip(asked_ids[some], nearest(index, asked_ids[some], asked_vectors[some], codes[some], k)):
                    found.append((np.full(len(near), own), index.ids[near], score))
        return pa.table({n: np.concatenate([f[i] for f in found]) for i, n in enumerate(("query_id", "id", "score"))})

    met = rows.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block")).applyInArrow(meet, out)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
