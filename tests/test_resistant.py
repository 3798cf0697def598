"""The resistant line is the minimum of its cost, and single wrong values do not
move it.  All rows are made up for the tests."""

import numpy as np
import pytest

from votedelta.operators.resistant import resistant_fit


def _cost(rows, a, b, s):
    r = np.abs([y - a - b * x for y, x in rows])
    return float(np.where(r <= 1.35 * s, s + r * r / max(s, 1e-300), s + 2.7 * r - 1.8225 * s).sum())


def test_line_is_the_minimum_and_ignores_how_wrong_a_value_is(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(20, 5, 60)
    noisy = [[float(v), float(u)] for v, u in zip(1 + 0.03 * x + draw.normal(size=60) / 20, x)]
    noisy[7][0] = 90.0
    worse = [list(r) for r in noisy]
    worse[7][0] = 90_000.0
    groups = {"noisy": noisy, "worse": worse, "constant": [[v, 3.0] for v in (1.0, 1.1, 1.3, 50.0)], "on one line": [[2.0 * u, float(u)] for u in range(9)] + [[70.0, 4.0]],
              "single": [[5.0, 1.0]]}
    rows = [(k, y, u) for k, g in groups.items() for y, u in g] + [("noisy", None, 1.0), ("noisy", 1.0, float("nan")), ("empty", None, None)]
    got = {r.party: r for r in resistant_fit(spark.createDataFrame(rows, "party string, y double, x double").repartition(3), ["party"], "y", "x").collect()}
    assert {k: r.rows for k, r in got.items()} == {k: len(g) for k, g in groups.items()}
    for name, g in groups.items():
        a, b, s = got[name].intercept, got[name].slope or 0.0, got[name].scale
        best = _cost(g, a, b, s)
        for size in 10.0 ** np.arange(-6, 1):
            for da, db, ds in draw.normal(size=(40, 3)) * size:
                assert best <= _cost(g, a + da - db * 20, b + db, max(1e-12, s + ds)) + 1e-8
    assert got["constant"].slope is None and got["single"].slope is None
    assert (got["on one line"].slope, got["on one line"].scale) == pytest.approx((2, 0), abs=1e-8)
    assert (got["worse"].intercept, got["worse"].slope, got["worse"].scale) == pytest.approx((got["noisy"].intercept, got["noisy"].slope, got["noisy"].scale), rel=1e-6)


def test_no_rows_give_no_lines(spark):
    assert resistant_fit(spark.createDataFrame([], "party string, y double, x double"), ["party"], "y", "x").count() == 0
