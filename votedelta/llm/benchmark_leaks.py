"""Benchmark items that leaked into documents, also when they are reworded.

Documents are read as overlapping passages.  The telling words of the benchmark
give each passage a TF-IDF vector.  A randomised singular value decomposition,
summed up over all passages, maps the vectors into a small latent space, where
passages near an item become candidates.  The longest common subsequence of
words decides, and for loose matches the item's last words, its answer, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.llm.textblocks import Words, blocks, words
from votedelta.session import ship_package

PASSAGE, STEP = 32, 16
#: Words in a larger share of passages tell too little, unless an item needs them:
#: the rarer half of each item's words always counts.  A leak has 70 % of an item's
#: words, so also one that replaces the rarest keeps two fifths of that half.
COMMON = 0.002
TELLING_SHARE, TELLING_WORDS = 0.5, 8
TERM_CHUNK = 256


class Items(NamedTuple):
    """Benchmark items: ids, word hashes of each, and all their distinct words."""

    ids: list
    words: list[np.ndarray]
    terms: np.ndarray


def read_items(rows: list) -> Items:
    texts = pa.array([r.text for r in rows], pa.string())
    each = [own.hash[a:b] for block in blocks(texts) for own in (words(block.data, block.offsets),)
            for a, b in zip(own.bounds[:-1], own.bounds[1:])]
    return Items([r.item_id for r in rows], each, np.unique(np.concatenate([np.zeros(0, np.uint64), *each])))


def _terms(hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words that the benchmark has, and their numbers."""
    low = np.zeros(1 << 16, bool)
    low[(terms & np.uint64(0xFFFF)).astype(np.int64)] = True
    place = np.flatnonzero(low[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(terms, hashes[place]), len(terms) - 1)
    same = terms[at] == hashes[place]
    return place[same], at[same]


def passages(own: Words, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first and last word (exclusive) of every passage."""
    n = np.diff(own.bounds)
    count = np.where(n > PASSAGE, -(-(n - PASSAGE) // step) + 1, np.minimum(n, 1))
    document = np.repeat(np.arange(len(n)), count)
    first = own.bounds[document] + step * (np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count))
    return document, first, np.minimum(first + PASSAGE, own.bounds[document + 1])


def _vectors(own: Words, terms: np.ndarray, step: int) -> tuple[np.ndarray, ...]:
    """Passages, and (passage, term) for each distinct benchmark word in one."""
    document, first, last = passages(own, step)
    place, term = _terms(own.hash, terms)
    begin, end = np.searchsorted(place, first), np.searchsorted(place, last)
    size = end - begin
    row = np.repeat(np.arange(len(first)), size)
    at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    both = np.unique(row * len(terms) + term[at])
    return document, first, last, both // len(terms), both % len(terms)


def _project(row: np.ndarray, term: np.ndarray, n: int, space: np.ndarray) -> np.ndarray:
    """Sums of the terms' vectors for each of ``n`` passages."""
    out = np.zeros((n, space.shape[1]), np.float32)
    size = np.bincount(row, minlength=n)
    order = np.argsort(-size, kind="stable")
    first, size = (np.cumsum(size) - size)[order], size[order]
    # The first terms of all passages are added at once, then the second ones, and so on.
    sums = np.zeros_like(out)
    for k in range(size[0] if n else 0):
        live = int(np.searchsorted(-size, -k))
        sums[:live] += space[term[first[:live] + k]]
    out[order] = sums
    return out


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("text").where("text <> ''")


def weights(docs: DataFrame, items: Items) -> np.ndarray:
    """Inverse document frequency of the items' words over all passages, zero
    for common words that no item needs."""
    held = docs.sparkSession.sparkContext.broadcast(items.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(held.value) + 1, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                _, first, _, _, term = _vectors(words(block.data, block.offsets), held.value, PASSAGE)
                total[-1] += len(first)
                total[:-1] += np.bincount(term, minlength=len(held.value))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": some, "n": total[some]})

    sums = _texts(docs).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(len(items.terms) + 1)
    for r in sums:
        total[r.term] = r.n
    passages_read, seen = max(1, total[-1]), total[:-1]
    needed = seen <= COMMON * passages_read
    for own in items.words:
        at = np.searchsorted(items.terms, own)
        at = at[np.argsort(seen[at], kind="stable")]
        needed[at[:max(TELLING_WORDS, int(np.ceil(TELLING_SHARE * len(at))))]] = True
    return np.where(needed, np.log((passages_read + 2) / (seen + 1)), 0)


def latent_space(docs: DataFrame, items: Items, weight: np.ndarray, size: int = 96, seed: int = 11) -> np.ndarray:
    """Right singular vectors of the passages' TF-IDF matrix, from one product of
    the matrix and its transpose with random vectors, summed over all passages."""
    spark = docs.sparkSession
    size = max(1, min(size, len(items.terms)))
    start = np.random.default_rng(seed).standard_normal((len(items.terms), size))
    held = spark.sparkContext.broadcast((items.terms, (start * weight[:, None]).astype(np.float32)))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, space = held.value
        total = np.zeros(space.shape)
        for batch in batches:
            for block in blocks(batch.column(0)):
                _, first, _, row, term = _vectors(words(block.data, block.offsets), terms, PASSAGE)
                seen = _project(row, term, len(first), space)
                order = np.argsort(term, kind="stable")
                if len(order):
                    new = np.flatnonzero(np.append(True, np.diff(term[order]) != 0))
                    total[term[order][new]] += np.add.reduceat(seen[row[order]], new, axis=0)
        parts = range(0, len(total), TERM_CHUNK)
        yield pa.RecordBatch.from_pydict({"chunk": list(parts), "sums": [total[i:i + TERM_CHUNK].astype(np.float32).tobytes() for i in parts]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, sums in zip(*(c.to_pylist() for c in batch.columns)):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(sums, np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([v.astype(np.float32).tobytes() for v in total.values()], pa.binary())],
                                         names=["chunk", "sums"])

    kind = "chunk long, sums binary"
    image = np.zeros(start.shape)
    for r in _texts(docs).mapInArrow(multiply, kind).repartition("chunk").mapInArrow(add, kind).collect():
        part = np.frombuffer(r.sums, np.float32).reshape(-1, size)
        image[r.chunk:r.chunk + len(part)] = part
    image *= weight[:, None]
    # The product is positive semidefinite, so its image and its values on the
    # random vectors give its eigenvectors; a small shift keeps this stable.
    shift = 1e-6 * np.linalg.norm(image) + 1e-9
    image += shift * start
    inner = start.T @ image
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    root = turn / np.sqrt(np.maximum(values, values.max() * 1e-9 + 1e-12))
    vectors, _, _ = np.linalg.svd(image @ root, full_matrices=False)
    return vectors


def common_subsequence(masks: dict[int, int], size: int, text: list[int]) -> int:
    """Length of the longest common subsequence of ``text`` and a sequence of
    ``size`` words whose places of each word are given as bits."""
    open_places = full = (1 << size) - 1
    for places in map(masks.get, text):
        if places:
            hit = open_places & places
            open_places = (open_places + hit | open_places - hit) & full
    return (full & ~open_places).bit_count()


def _masks(sequence: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, word in enumerate(sequence):
        out[word] = out.get(word, 0) | 1 << i
    return out


class Sequence:
    """An item's words, prepared for comparison with many texts."""

    def __init__(self, words: list[int], reworded: float, verbatim: float, answer_words: int):
        self.size, self.reworded, self.verbatim = len(words), reworded, verbatim
        self.masks, self.answer, self.answer_size = _masks(words), _masks(words[-answer_words:]), min(len(words), answer_words)
        self.distinct = frozenset(words)
        #: A leak has so many of the words, and so many distinct ones.
        self.least = int(np.ceil(min(reworded, verbatim) * self.size - 1e-6))
        self.least_distinct = self.least - self.size + len(self.distinct)

    def leaked_share(self, text: list[int]) -> float | None:
        """The part of the words that ``text`` has in order if that makes a leak.
        Texts that lack too many of the words are not compared in order."""
        if len(self.distinct.intersection(text)) < self.least_distinct:
            return None
        share = common_subsequence(self.masks, self.size, text) / self.size
        if share >= self.verbatim or share >= self.reworded and 2 * common_subsequence(self.answer, self.answer_size, text) > self.answer_size:
            return share
        return None


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.4, reworded: float = 0.7, verbatim: float = 0.85,
               answer_words: int = 5, block_items: int = 5_000) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_id`` and ``share``,
    the part of the item's words that the document has in the same order.

    A share of ``verbatim`` is a leak.  From ``reworded`` on it is one if most of
    the item's last ``answer_words`` words are there as well.  Items are handled
    ``block_items`` at a time, each block against all documents.  Words are
    compared with A-Z in lower case.  Null and empty texts and items match
    nothing; rows that repeat an id give one result per pair of ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    wanted = benchmark.selectExpr("cast(item_id as long) as item_id", "text").where("text rlike '[^\\\\s]'").distinct()
    kind = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id long, share double"
    found = docs.where("false").selectExpr("doc_id", "0L as item_id", "0d as share")
    parts = -(-wanted.count() // block_items)
    for part in range(parts):
        items = read_items(wanted.where(f"pmod(xxhash64(item_id, text), {parts}) = {part}").collect())
        if items.ids:
            found = found.union(_search(docs, items, cosine, (reworded, verbatim, answer_words), kind))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def _search(docs: DataFrame, items: Items, cosine: float, limits: tuple[float, float, int], kind: str) -> DataFrame:
    weight = weights(docs, items)
    every = items.terms
    items, weight = items._replace(terms=items.terms[weight > 0]), weight[weight > 0]
    space = (latent_space(docs, items, weight) * weight[:, None]).astype(np.float32)
    bounds = np.cumsum([0, *map(len, items.words)])
    joined = Words(np.zeros(0), np.zeros(0), np.concatenate(items.words), bounds)
    of_item, first, _, row, term = _vectors(joined, items.terms, STEP)
    asked = _unit(_project(row, term, len(first), space))
    # A passage with a single telling word is near an item only if that has no more.
    least = min(2, int(np.bincount(row, minlength=len(first)).min()))
    held = docs.sparkSession.sparkContext.broadcast((items, every, least, space, asked, of_item))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, every, least, space, asked, of_item = held.value
        sequences = [Sequence(np.searchsorted(every, w).tolist(), *limits) for w in items.words]
        sizes, needed = np.array([s.size for s in sequences]), np.array([s.least for s in sequences])
        for batch in batches:
            out: list[tuple] = []
            for block in blocks(batch.column(1)):
                own = words(block.data, block.offsets)
                place, known = _terms(own.hash, every)
                known = known.tolist()
                document, first, last, row, term = _vectors(own, items.terms, STEP)
                held_words = np.bincount(row, minlength=len(first))
                live = np.flatnonzero(held_words >= max(1, least))
                row, term = row[held_words[row] >= least], term[held_words[row] >= least]
                seen = _unit(_project(np.searchsorted(live, row), term, len(live), space))
                for at in range(0, len(live), 4096):
                    near, item = np.nonzero(seen[at:at + 4096] @ asked.T >= cosine)
                    p, i = np.divmod(np.unique(live[at + near] * len(sizes) + of_item[item]), len(sizes))
                    begin = np.searchsorted(place, np.maximum(own.bounds[document[p]], first[p] - sizes[i]))
                    end = np.searchsorted(place, np.minimum(own.bounds[document[p] + 1], last[p] + sizes[i]))
                    enough = end - begin >= needed[i]
                    for d, i, a, b in zip(*(x[enough].tolist() for x in (document[p], i, begin, end))):
                        share = sequences[i].leaked_share(known[a:b])
                        if share is not None:
                            out.append((block.first + d, items.ids[i], share))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r[0] for r in out], pa.int64())), pa.array([r[1] for r in out], pa.int64()),
                 pa.array([r[2] for r in out], pa.float64())], names=["doc_id", "item_id", "share"])

    return docs.select("doc_id", "text").where("text <> ''").mapInArrow(run, kind)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / (np.sqrt((rows ** 2).sum(axis=1, keepdims=True)) + 1e-9)
