"""The scored-ratio chain and both models equal a plain-Python computation
built on the reference SQL's contested districts and ticket gaps."""

import math
import os

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from votedelta import catalog
from votedelta.plans.reference_sql import CONTESTED_DISTRICTS, TICKET_GAP
from votedelta.sources.schemas import TABLES

from tests.test_score_pages_bruteforce import _scores


def _betacf(a, b, x):
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        for aa in (m * (b - m) * x / ((a + m2 - 1) * (a + m2)),
                   -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1))):
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + aa / c
            c = c if abs(c) > tiny else tiny
            h *= d * c
    return h


def _t_p(t, df):
    x = df / (df + t * t)
    front = math.exp(math.lgamma(df / 2 + 0.5) - math.lgamma(df / 2) - math.lgamma(0.5)
                     + (df / 2) * math.log(x) + 0.5 * math.log(1 - x)) if 0 < x < 1 else 0.0
    if x < (df / 2 + 1) / (df / 2 + 2.5):
        return front * _betacf(df / 2, 0.5, x) / (df / 2)
    return 1.0 - front * _betacf(0.5, df / 2, 1 - x) / 0.5


def _ols(points):
    x = np.array([p[0] for p in points])
    y = np.array([p[1] for p in points])
    n = len(x)
    sxx = ((x - x.mean()) ** 2).sum()
    b = ((x - x.mean()) * (y - y.mean())).sum() / sxx
    a = y.mean() - b * x.mean()
    s2 = max(((y - y.mean()) ** 2).sum() - b * b * sxx, 0) / (n - 2)
    se_b = math.sqrt(s2 / sxx)
    se_a = math.sqrt(s2 * (1 / n + x.mean() ** 2 / sxx))
    return a, b, se_a, se_b, n


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def chain(folder):
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    contested = con.sql(CONTESTED_DISTRICTS).fetchall()
    gaps = con.sql(TICKET_GAP).fetchall()
    pages = pq.read_table(os.path.join(folder, "score_pages.parquet")).to_pylist()
    latest = max(pages, key=lambda p: (p["fetched_at"], p["page_id"]))["page_id"]
    members = [s for s in _scores(pages) if s[0] == latest]
    scored = [(c[0], c[1], c[2], c[3], c[4], m[2], m[3], m[5], m[6], m[7])
              for c in contested for m in members if m[4] == c[2]]
    ranges = {}
    for row in scored:
        ranges.setdefault((row[2], row[9]), []).append(row[4])
    ranged = []
    for row in scored:
        hits = [(max(v for v in vs if v is not None), min(v for v in vs if v is not None))
                for (sd, _), vs in ranges.items() if sd == row[2] and any(v is not None for v in vs)] \
            if row[3] == "R" else []
        ranged += [row + h for h in hits] or [row + (None, None)]
    with_gap = []
    for row in ranged:
        matches = [g[1] for g in gaps if g[0] == row[2]]
        with_gap += [row + (g,) for g in matches] or [row + (None,)]
    return scored, with_gap


def test_scored_ratios(spark, folder, chain):
    scored, _ = chain
    got = [tuple(r) for r in catalog.scored_ratios(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(scored, key=str)


def test_score_model(spark, folder, chain):
    scored, _ = chain
    got = {r["party"]: r for r in catalog.score_model(spark, folder).collect()}
    for party in {r[3] for r in scored}:
        a, b, _, _, _ = _ols([(r[9], r[4]) for r in scored if r[3] == party
                              and r[9] is not None and r[4] is not None])
        assert got[party]["baseline"] == pytest.approx(100 * a, rel=1e-9)
        assert got[party]["change_per_point"] == pytest.approx(100 * b, rel=1e-9)


def test_gap_model(spark, folder, chain):
    _, with_gap = chain
    assert catalog.ratios_with_gap(spark, folder).count() == len(with_gap)
    got = {(r["party"], r["term"]): r for r in catalog.gap_model(spark, folder).collect()}
    for party in {r[3] for r in with_gap if r[4] is not None and r[12] is not None}:
        a, b, se_a, se_b, n = _ols([(r[12], r[4]) for r in with_gap if r[3] == party
                                    and r[12] is not None and r[4] is not None])
        for term, est, se in (("(Intercept)", a, se_a), ("gap", b, se_b)):
            row = got[(party, term)]
            assert row["estimate"] == pytest.approx(est, rel=1e-9, abs=1e-12)
            assert row["std_error"] == pytest.approx(se, rel=1e-9)
            assert row["p_value"] == pytest.approx(_t_p(est / se, n - 2), rel=1e-6, abs=1e-12)
