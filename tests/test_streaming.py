"""Streaming totals equal the batch totals and survive a restart.

All states, candidates, counts and files here are made up for the tests.
"""

import datetime
import os

from votedelta.plans.feeds import conform_positional_feed
from votedelta.sources import schemas
from votedelta.sources.store import TableStore
from votedelta.streaming.positional import stream_positional_totals


def _rows(spark, rows):
    posted = datetime.datetime(2018, 11, 6, 21, 0, 0)
    full = [("BT", "01", f"{i:04d}", "0104", office, district, "1", cand, None, None, party, 1, 1, votes,
             0.0, 0, posted) for i, (office, district, cand, party, votes) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.POSITIONAL_RETURNS)


def _totals(rows):
    return sorted((r["district"], r["candidate"], r["party"], r["candidate_votes"]) for r in rows)


def test_stream_restart_neither_loses_nor_recounts(spark, scratch):
    source = os.path.join(scratch, "landing")
    first = _rows(spark, [("U.S. Representative District 3", 3, "Ann", "DFL", 10),
                          ("U.S. Representative District 3", 3, "Ann", "DFL", 10),
                          ("U.S. Senator", 0, "Sen", "R", 99),
                          ("U.S. Representative District 4", 4, "WRITE-IN**", "WI", 1)])
    second = _rows(spark, [("U.S. Representative District 3", 3, "Ann", "DFL", 5),
                           ("U.S. Representative District 4", 4, "Bo", "R", None)])
    first.coalesce(1).write.parquet(f"{source}/batch1.parquet")
    store = TableStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "checkpoint")
    got = stream_positional_totals(spark, source, "Quinwyn", store, checkpoint)
    assert _totals(got.collect()) == _totals(conform_positional_feed(first, "Quinwyn").collect())
    second.coalesce(1).write.parquet(f"{source}/batch2.parquet")
    got = stream_positional_totals(spark, source, "Quinwyn", store, checkpoint)
    want = conform_positional_feed(first.unionByName(second), "Quinwyn")
    assert _totals(got.collect()) == _totals(want.collect())
    assert ("3", "Ann", "D", 25) in _totals(got.collect())
    again = stream_positional_totals(spark, source, "Quinwyn", store, checkpoint)
    assert _totals(again.collect()) == _totals(want.collect())


def test_stream_query_reads_a_table_stored_as_a_folder(spark, data_dir, scratch):
    from votedelta import catalog
    spark.read.parquet(f"{data_dir}/sf0.001/positional_returns.parquet").repartition(3).write.parquet(f"{scratch}/positional_returns.parquet")
    streamed = catalog.stream_positional_totals(spark, scratch)
    whole = catalog.conform_positional_feed(spark, scratch)
    assert sorted(map(str, streamed.select(whole.columns).collect())) == sorted(map(str, whole.collect()))
