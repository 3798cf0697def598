"""The two-predictor model equals numpy, and bootstrap intervals are stable and
cover.  All rows are made up for the tests."""

import numpy as np
import pytest

from votedelta.operators.regression import bootstrap_intervals, two_predictor_table


def _table(spark, rows):
    df = spark.createDataFrame([tuple(None if v is None else float(v) if i else v for i, v in enumerate(r)) for r in rows], "party string, y double, x double, z double")
    return {(r.party, r.term): tuple(r)[2:] for r in two_predictor_table(df.repartition(3), ["party"], "y", "x", "z").collect()}


def test_two_predictors_equal_numpy(spark):
    draw = np.random.default_rng(3)
    x, z = draw.normal(1e4, 5, 40), draw.normal(size=40)
    y = 3 + 2 * x - z + draw.normal(size=40)
    rows = [("D", *r) for r in zip(y, x, z)] + [("D", None, 1, 1), ("D", 1, float("nan"), 1)]
    got = _table(spark, rows)
    design = np.column_stack([np.ones(40), x - x.mean(), z])
    fit, rss, *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(rss[0] / 37 * np.diag(np.linalg.inv(design.T @ design)))
    for at, term in ((1, "x"), (2, "z")):
        assert got["D", term][:3] == pytest.approx((fit[at], errors[at], fit[at] / errors[at]), rel=1e-6)
    assert got["D", "(Intercept)"][0] == pytest.approx(fit[0] - fit[1] * x.mean(), rel=1e-6)
    assert 0 <= got["D", "z"][3] < 0.001


def test_predictors_that_add_nothing(spark):
    got = _table(spark, [("same", i % 3, i, 2 * i + 1) for i in range(9)] + [("flat x", i * i, 5, i) for i in range(9)] + [("flat", i, 1, 1) for i in range(4)]
                 + [("exact", 1 + i + 2 * j, i, j) for i in range(3) for j in range(3)] + [("few", 1, 1, 2), ("few", 5, 2, 9), ("few", 7, 3, 1)])
    empty = (None,) * 4
    assert got["same", "z"] == empty and got["same", "x"][1] > 0
    assert got["flat x", "x"] == empty and got["flat x", "z"][0] == pytest.approx(8)
    assert got["flat", "x"] == got["flat", "z"] == empty and got["flat", "(Intercept)"][0] == 1.5
    assert got["exact", "z"][0] == pytest.approx(2) and got["exact", "z"][1:] == (None,) * 3
    assert got["few", "x"][1:] == (None,) * 3 and got["few", "x"][0] is not None


def test_bootstrap_intervals(spark):
    draw = np.random.default_rng(1)
    samples = [(f"s{s}", f"u{u}", float(2 + 3 * x + e), float(x)) for s in range(60) for u, (x, e) in enumerate(zip(draw.normal(size=40), draw.standard_t(4, 40)))]
    rows = samples + [("flat", f"u{u}", float(u), 1.0) for u in range(9)] + [("s0", None, None, 1.0)]
    df = spark.createDataFrame(rows, "sample string, unit string, y double, x double")
    fits = [bootstrap_intervals(d, ["sample"], "unit", "y", "x", replicates=400).collect() for d in (df.repartition(2), df.orderBy("y").repartition(7))]
    first, second = ({(r.sample, r.term): tuple(r)[2:] for r in fit} for fit in fits)
    assert first.keys() == second.keys() and len(first) == 120
    assert all(first[k] == pytest.approx(second[k]) for k in first)
    assert sum(low <= 3 <= high for (_, term), (_, low, high) in first.items() if term == "slope") >= 50


def test_a_unit_is_drawn_as_a_whole(spark):
    # Copies of rows within a unit say nothing new, so the interval stays.
    draw = np.random.default_rng(2)
    rows = [("a", f"u{u}", float(x + draw.normal()), float(x)) for u, x in enumerate(draw.normal(size=30))]
    once, often = (bootstrap_intervals(spark.createDataFrame(r, "k string, unit string, y double, x double"), ["k"], "unit", "y", "x", 300).orderBy("term").collect()
                   for r in (rows, rows * 5))
    assert [tuple(r)[2:] for r in once] == [pytest.approx(tuple(r)[2:]) for r in often]
