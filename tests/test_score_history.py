"""Validity times of member scores equal a walk through the snapshots."""

import random
from datetime import datetime, timedelta

from votedelta.plans.scores import member_score_history


def test_history_equals_a_walk_through_the_snapshots(spark):
    draw = random.Random(6)
    start = datetime(2018, 1, 1)
    pages = [(i, start + timedelta(days=draw.randrange(25))) for i in range(40)]
    rows = [(page, k, f"D{draw.randrange(2)}", draw.choice(["a", "b", None]), draw.choice([1.0, 2.0, None]), 0.5, None) for page, _ in pages for k in range(draw.randrange(5))]
    chosen = sorted({at: page for page, at in sorted(pages)}.items())
    expected = []
    for who in {r[2:4] for r in rows}:
        run = None
        for at, page in chosen:
            listed = [r[4:] for r in sorted(rows, key=lambda r: r[1]) if r[0] == page and r[2:4] == who]
            if run and (not listed or listed[-1] != run[0]):
                expected.append((*who, *run[0], run[1], at, run[2]))
                run = None
            if listed:
                run = (run[0], run[1], run[2] + 1) if run else (listed[-1], at, 1)
        if run:
            expected.append((*who, *run[0], run[1], None, run[2]))
    scores = spark.createDataFrame(rows, "page_id long, row_index int, state_district string, member string, score double, margin double, plus_minus double")
    found = member_score_history(scores.repartition(4), spark.createDataFrame(pages, "page_id long, fetched_at timestamp_ntz")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
