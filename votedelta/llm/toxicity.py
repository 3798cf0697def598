"""Toxicity scores from character n-grams.

A linear classifier reads which character n-grams a text contains.  Each n-gram
counts as much as its naive Bayes log-count ratio: the log of how much more
often labelled toxic texts contain it than clean ones do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.llm.textblocks import blocks
from votedelta.session import ship_package

SIZES = (3, 4, 5)
BUCKET_BITS = 18
#: Text read at a time; its n-grams need some fifty bytes for each of these.
GRAM_BYTES = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    """``weight`` per n-gram bucket, zero for those that tell nothing."""

    weight: np.ndarray
    bias: float


def _buckets(texts: pa.Array) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """Per block of texts: for each n-gram size the bucket at every position of
    the joined lower-case texts, then where each text begins and its length."""
    gap = "\n" * max(SIZES)
    for block in blocks(texts, GRAM_BYTES):
        raw = block.data.tobytes()
        each = [raw[a:b].decode().lower() for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())]
        codes = np.frombuffer((gap.join(each) + gap).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        length = np.array([len(t) for t in each])
        hashed, found = codes * _STEP, []
        for size in range(2, max(SIZES) + 1):
            hashed = (hashed[:-1] + codes[size - 1:]) * _STEP
            if size in SIZES:
                found.append((hashed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        yield found, np.cumsum(length + len(gap)) - length - len(gap), length


def grams(texts: pa.Array, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per block of texts: each of the ``wanted`` buckets that a text contains,
    once, with the text it is in, and the number of texts."""
    for found, begin, length in _buckets(texts):
        held = []
        for bucket in found:
            at = np.flatnonzero(wanted[bucket])
            owner = np.searchsorted(begin, at, side="right") - 1
            inside = at < begin[owner] + length[owner]
            held.append(owner[inside] << BUCKET_BITS | bucket[at[inside]])
        both = np.unique(np.concatenate(held))
        yield both & ((1 << BUCKET_BITS) - 1), both >> BUCKET_BITS, len(length)


def _sample(labelled: DataFrame, limit: int) -> DataFrame:
    """Up to about ``limit`` rows, as many of either label where there are."""
    counts = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    share = {k: min(1.0, limit / 2 / n) for k, n in counts.items()}
    keep = F.lit(False)
    for label, part in share.items():
        keep = keep | ((F.col("toxic") == label) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000)))
    return labelled.where(keep)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 16_000, features: int = 1_024) -> Model:
    """Fit the classifier on texts of ``docs`` (doc_id, text) with a ``toxic``
    label of 0 or 1 in ``labels`` (doc_id, toxic).

    About ``sample_rows`` labelled rows are used at most, half of either label
    where there are enough.  ``features`` n-grams whose share differs most
    significantly between the labels get a weight.  Rows with a null label or
    without a document are left out; a document with several labels counts as
    often.  Without any toxic or any clean row every text gets the same score
    below 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null")
    rows = docs.select("doc_id", "text").join(F.broadcast(_sample(known, sample_rows)), "doc_id").select("toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            label = iter(batch.column(0).to_pylist())
            for found, begin, length in _buckets(batch.column(1)):
                for first, n in zip(begin.tolist(), length.tolist()):
                    present = np.zeros(1 << BUCKET_BITS, bool)
                    for bucket in found:
                        present[bucket[first:first + n]] = True
                    total[next(label)] += present
        held = np.flatnonzero(total.sum(0) > 0)
        yield pa.RecordBatch.from_pydict({"bucket": held, "clean": total[0][held], "toxic": total[1][held]})

    sizes = {r[0]: r[1] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), -1.0)
    found = (rows.mapInArrow(count, "bucket long, clean long, toxic long")
             .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    share = np.stack([(found["clean"] + 1) / (clean + 2), (found["toxic"] + 1) / (toxic + 2)])
    ratio = np.log(share[1] / share[0])
    pooled = share.mean(0)
    significance = np.abs(share[1] - share[0]) / np.sqrt(pooled * (1 - pooled) + 1e-9)
    best = np.argsort(-significance, kind="stable")[:features]
    scale = np.zeros(1 << BUCKET_BITS, np.float32)
    scale[found["bucket"].to_numpy()[best]] = ratio[best]
    held = spark.sparkContext.broadcast(scale)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for bucket, owner, n in grams(batch.column(1), held.value != 0):
                lists += np.split(bucket.astype(np.int32), np.searchsorted(owner, np.arange(1, n)))
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(0).cast(pa.int32()), "buckets": pa.array(lists, pa.list_(pa.int32()))})

    table = rows.mapInArrow(select, "toxic int, buckets array<int>").toArrow()
    lists = table.column("buckets").combine_chunks()
    return _fit(scale, table.column("toxic").to_numpy(), lists.flatten().to_numpy(), lists.value_lengths().to_numpy())


def _fit(scale: np.ndarray, label: np.ndarray, bucket: np.ndarray, length: np.ndarray, rounds: int = 150, decay: float = 1e-4) -> Model:
    """Logistic regression over n-gram presence times ``scale``, by gradient
    steps of a size that adapts to each weight."""
    row, x = np.repeat(np.arange(len(label)), length), scale[bucket]
    weight, seen = np.zeros(len(scale)), np.full(len(scale), 1e-8)
    bias = bias_seen = 0.0
    worth = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean())) / len(label)
    for _ in range(rounds):
        margin = np.bincount(row, weight[bucket] * x, len(label)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label) * worth
        slope = np.bincount(bucket, error[row] * x, len(scale)) + decay * weight
        seen += slope ** 2
        weight -= 0.1 * slope / np.sqrt(seen)
        bias_seen += error.sum() ** 2
        bias -= 0.1 * error.sum() / np.sqrt(bias_seen + 1e-8)
    return Model((weight * scale).astype(np.float32), float(bias))


def score(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``score`` (0 to 1, higher for toxic) of every whole text.

    Null and empty texts get the score of a text without any telling n-gram.
    Repeated rows are scored each, an empty table gives an empty one, and other
    columns are not read.
    """
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(*keep).withColumn("score", F.lit(0.0)).schema
    names = keep if "text" in keep else (*keep, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, bias = held.value
        told = weight != 0
        for batch in batches:
            out = []
            for bucket, owner, n in grams(batch.column(names.index("text")), told):
                out.append(np.bincount(owner, weight[bucket], n))
            margin = np.concatenate(out) if out else np.zeros(0)
            value = 1 / (1 + np.exp(-np.clip(margin + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(value)], names=[*keep, "score"])

    return docs.select(*names).mapInArrow(run, schema)
