"""From raw documents to token ids: the corpus cleaning pipeline.

Every stage takes the documents that the one before it left, and all but the
last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votedelta.llm import benchmark_leaks, byte_bpe, line_dedup, shingle_join, toxicity
from votedelta.llm.queries import HELD_OUT, read_ranks
from votedelta.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, trained on the folder's labels, finds clean."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"not ({HELD_OUT})")
    labelled = spark.read.parquet(f"{folder}/documents.parquet")
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    scored = toxicity.score(docs.select(others, "text"), toxicity.train(labelled, labels), keep=("others", "text"))
    return scored.where("score < 0.5").select("others.*", "text").select(docs.columns)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that earlier ones have; one that loses all its
    text goes, and ``n_chars`` follows the text."""
    kept = line_dedup.remove_copied_lines(docs).where("removed_lines = 0 or text rlike '[^\\\\s]'")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.expr("if(removed_lines = 0, n_chars, length(text))").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares 80 % of
    its five-word shingles.  Rows that repeat id and text are one document; rows
    without an id, or with that of another text, count as larger ids."""
    rows = docs.select(F.struct(*docs.columns).alias("doc")).selectExpr("doc", "doc.doc_id as id", "xxhash64(doc.text) as hash")
    same_id = "over (partition by id, if(id is null, hash, 0) order by hash)"
    rows = rows.selectExpr("*", f"row_number() {same_id} as place", f"lag(hash) {same_id} as previous").where("not hash <=> previous")
    # Keys made from hashes start at 2**62.
    rows = stored(rows.selectExpr("doc", "if(id is null or place > 1, shiftrightunsigned(xxhash64(id, hash), 2) + 4611686018427387904, cast(id as long)) as key"))
    similar = shingle_join.similar_documents(rows.selectExpr("key as doc_id", "doc.text as text"), size=5, percent=80)
    return rows.join(similar.where("doc_id <> component_id").selectExpr("doc_id as key"), "key", "left_anti").select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark.  Each text is judged
    by itself, also where ids are null or repeated."""
    rows = docs.select(F.struct(*docs.columns).alias("doc")).selectExpr("doc", "xxhash64(doc.doc_id, doc.text) as key")
    leaks = benchmark_leaks.find_leaks(rows.selectExpr("key as doc_id", "doc.text as text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.join(leaks.selectExpr("doc_id as key").distinct(), "key", "left_anti").select("doc.*")


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    ranks = read_ranks()
    encoded = byte_bpe.encode(docs, ranks, keep=("doc_id", "text"), offsets=False)
    decoded = byte_bpe.decode(encoded, ranks, keep=("doc_id", "text", "ids"))
    return decoded.selectExpr("doc_id", "ids", "size(ids) as n_tokens", "decoded = cast(coalesce(text, '') as binary) as lossless")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_copied_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
