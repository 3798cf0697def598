"""Streaming House candidate totals from the positional feed.

Precinct rows are read as a file stream in any order.  The running strict
totals per (district, candidate, party) live in Spark's state store under
the checkpoint folder, so a restart resumes after the last committed batch:
files already processed are not read again and none are skipped.  There is
no watermark, so no row is ever dropped for arriving late; the state holds
one small row per candidate.  Each batch replaces the stored totals table as
a whole through the versioned store, which makes the sink idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votedelta.plans.feeds import positional_house_rows
from votedelta.sources.schemas import POSITIONAL_RETURNS
from votedelta.sources.store import TableStore

TOTALS_TABLE = "positional_house_totals"


def running_totals(rows: DataFrame) -> DataFrame:
    """Streaming aggregate with the parts of a strict sum."""
    return positional_house_rows(rows).groupBy("district", "candidate", "party").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("votes").alias("_filled"),
        F.sum("votes").alias("_sum"),
    )


def finish_totals(running: DataFrame, state: str) -> DataFrame:
    return running.select(
        F.lit(state).alias("state"), "district", "candidate", "party",
        F.when(F.col("_rows") == F.col("_filled"), F.col("_sum")).alias("candidate_votes"))


def stream_positional_totals(spark: SparkSession, source: str, state: str, store: TableStore,
                             checkpoint: str, once: bool = True) -> DataFrame | None:
    """Run the streaming job over the Parquet files landing at ``source``, a path
    or pattern of files and folders, and in subfolders.  The landing folder is
    append-only: a file that replaces one of the same name is not read again.

    With ``once`` the query processes everything available and stops
    (``availableNow``), then the stored totals are returned; otherwise the
    query keeps running and None is returned after starting it.
    """
    stream = spark.readStream.schema(POSITIONAL_RETURNS).option("recursiveFileLookup", "true").parquet(source)

    def write_batch(batch: DataFrame, _epoch: int) -> None:
        store.publish(TOTALS_TABLE, finish_totals(batch, state))

    writer = (running_totals(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return store.read(TOTALS_TABLE)
    writer.start()
    return None
