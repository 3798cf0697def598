"""Named corpus queries: each applies one operator to a folder of tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votedelta.llm import (
    benchmark_leaks,
    byte_bpe,
    chat_format,
    hamming_index,
    line_dedup,
    periodic_runs,
    prefix_trie,
    secrets,
    shingle_join,
    suffix_dedup,
    toxicity,
    url_filter,
    warc,
)
from votedelta.llm.rows import arrow_schema, record_batches, rows
from votedelta.session import ship_package

#: A fifth of all documents, chosen by id, never gives labels to a model.
HELD_OUT = "pmod(crc32(cast(doc_id as string)), 5) = 0"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_ranks(folder: str | None = None) -> bytes:
    """The multilingual rank file in ``folder``, by default ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode its token ids again: the number of
    tokens and digests of the ids and of the decoded bytes."""
    ranks = read_ranks()
    encoded = byte_bpe.encode(_table(spark, folder, "documents"), ranks, offsets=False)
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    decoded = byte_bpe.decode(digests, ranks, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that learned no held-out label."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(f"not ({HELD_OUT})"))
    return toxicity.score(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))


#: Where pages may or may not come from: place and verdict.
URL_RULES = [
    url_filter.Rule("net/", "block"),
    url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"),
    url_filter.Rule("org/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge(_table(spark, folder, "pages"), URL_RULES)


def capture_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to a WARC archive, read it back and report each
    capture's payload and whether it repeats another page's."""
    path = warc.write_archive(_table(spark, folder, "pages"))
    page = "cast(nullif(regexp_extract({}, 'urn:page:(-?[0-9]+)', 1), '') as long)"
    return warc.assemble(warc.read_archive(spark, path)).selectExpr(
        page.format("record_id") + " as page_id",
        "coalesce(octet_length(payload), cast(regexp_extract(string(metadata.content), 'payload-bytes: ([0-9]+)', 1) as int)) + 0L as payload_bytes",
        "coalesce(" + warc.base32_sha1("payload") + ", payload_digest) as payload_digest",
        "record_type", page.format("refers_to") + " as refers_to")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Likely secrets in every document, with a score for each candidate."""
    return secrets.scan(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return hamming_index.search(vectors, vectors.where("vec_id % 20 = 0"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of four-word shingles and the smallest document
    that links of at least 85 % similarity lead to."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"))


def copied_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one has."""
    return line_dedup.remove_copied_lines(_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in 400-byte strings that occur elsewhere,
    and a digest of what is left."""
    found = suffix_dedup.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or reworded."""
    return benchmark_leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations share, and the words this saves.
    ``conversations`` (conv_id) also lists those without turns."""
    return prefix_trie.prefix_trie(turns, conversations)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: how many, the longest, and digests of all of
    them and of the text that keeps one period of each."""
    found = periodic_runs.collapse_runs(docs).withColumn(
        "top", F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))"))
    return found.selectExpr(
        "doc_id", "cast(size(runs) as long) as n_runs", "-top.start as start", "top.length as length", "-top.period as period",
        "1000 * top.length div -top.period as exponent_milli",
        "sha2(array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), ''), 256) as runs_sha256",
        "sha2(collapsed, 256) as collapsed_sha256")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training text, read it back and report each one's
    turns and what a model learns to say."""
    ship_package(conversations.sparkSession)
    formatted = chat_format.format_turns(conversations).select("conv_id", "turn", "pieces")
    kind = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in groupby(rows(batches), itemgetter(0)):
            said, learned, n_turns, loss_chars, chars = sha256(), sha256(), 0, 0, 0
            for _, _, pieces in turns:
                text = "".join(piece["text"] for piece in pieces)
                chars += len(text)
                for role, body in chat_format.read_turns(text):
                    n_turns += 1
                    said.update(f"{role}\n{body}\n".encode())
                for piece in pieces:
                    if piece["loss"]:
                        body = chat_format.unescape(piece["text"])
                        loss_chars += len(body)
                        learned.update(body.encode())
            yield conv_id, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), chars

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from record_batches(read(batches), arrow_schema(kind))

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "pieces").mapInArrow(digest, kind)
