"""Generic operators on small hand-built rows.

All states, candidates, counts and files here are made up for the tests.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from votedelta.operators.aggregates import skipping_sum, strict_sum
from votedelta.operators.regression import coefficient_table, fit_bands, fit_statistics
from votedelta.operators.reshape import nest_sorted, pivot_unique
from votedelta.operators.windows import keep_groups_of_size, keep_top_with_ties


def test_strict_and_skipping_sums(spark):
    df = spark.createDataFrame([("a", 5), ("a", None), ("b", None), ("b", None), ("c", 2)], "k string, v long")
    rows = {r["k"]: (r["skip"], r["strict"]) for r in
            df.groupBy("k").agg(skipping_sum("v").alias("skip"), strict_sum("v").alias("strict")).collect()}
    assert rows == {"a": (5, None), "b": (0, None), "c": (2, 2)}


def test_top_with_ties_keeps_ties_and_drops_unknown_groups(spark):
    df = spark.createDataFrame(
        [("g1", "x", 70), ("g1", "y", 70), ("g1", "z", 5), ("g2", "x", 70), ("g2", "y", None),
         (None, "x", 3), (None, "y", 1)], "g string, c string, v long")
    got = sorted((r["g"] or "", r["c"]) for r in keep_top_with_ties(df, ["g"], "v").collect())
    assert got == [("", "x"), ("g1", "x"), ("g1", "y")]


def test_groups_of_size(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "k string, v int")
    assert sorted(r["v"] for r in keep_groups_of_size(df, ["k"], 2).collect()) == [1, 2]


def test_pivot_unique_fails_on_repeated_cell(spark):
    ok = spark.createDataFrame([("D", "a", 1.0), ("D", "b", 2.0), ("R", "a", 3.0)], "p string, t string, v double")
    wide = {r["p"]: (r["A"], r["B"]) for r in pivot_unique(ok, ["p"], "t", {"a": "A", "b": "B"}, "v").collect()}
    assert wide == {"D": (1.0, 2.0), "R": (3.0, None)}
    repeated = ok.unionByName(spark.createDataFrame([("D", "a", 9.0)], "p string, t string, v double"))
    with pytest.raises(Exception, match="repeated cell"):
        pivot_unique(repeated, ["p"], "t", {"a": "A", "b": "B"}, "v").collect()


def test_nest_sorted_orders_elements(spark):
    df = spark.createDataFrame([("s", None, "x"), ("s", 10, "b"), ("s", 9, "a"), ("s", 1, "c")],
                               "s string, n int, d string")
    row = nest_sorted(df, ["s"], [F.col("n").isNull(), F.col("n"), F.col("d")], ["n", "d"], "items").first()
    assert [(e["n"], e["d"]) for e in row["items"]] == [(1, "c"), (9, "a"), (10, "b"), (None, "x")]


POINTS = [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0), (None, 9.0)]


def test_least_squares_coefficients(spark):
    df = spark.createDataFrame([("g", x, y) for x, y in POINTS], "g string, x double, y double")
    stats = fit_statistics(df, ["g"], "y", "x")
    assert stats.first()["n"] == 5
    rows = {r["term"]: r for r in coefficient_table(stats, ["g"], "x").collect()}
    assert rows["(Intercept)"]["estimate"] == pytest.approx(2.2)
    assert rows["(Intercept)"]["std_error"] == pytest.approx(0.938083, abs=1e-6)
    assert rows["x"]["estimate"] == pytest.approx(0.6)
    assert rows["x"]["std_error"] == pytest.approx(0.282843, abs=1e-6)
    assert rows["x"]["statistic"] == pytest.approx(2.121320, abs=1e-6)
    assert rows["x"]["p_value"] == pytest.approx(0.124027, abs=1e-6)


def test_fit_band_at_smallest_x(spark):
    df = spark.createDataFrame([("g", x, y) for x, y in POINTS], "g string, x double, y double")
    bands = fit_bands(fit_statistics(df, ["g"], "y", "x"), ["g"]).orderBy("point").collect()
    assert len(bands) == 80
    first = bands[0]
    assert first["x"] == pytest.approx(1.0) and bands[-1]["x"] == pytest.approx(5.0)
    assert first["fit"] == pytest.approx(2.8)
    assert first["std_error"] == pytest.approx(0.692820, abs=1e-6)
    assert first["band_upper"] - first["fit"] == pytest.approx(3.182446 * 0.692820, abs=1e-5)


def test_constant_x_and_tiny_groups(spark):
    df = spark.createDataFrame([("c", 2.0, 1.0), ("c", 2.0, 3.0), ("t", 1.0, 1.0), ("t", 2.0, 3.0)],
                               "g string, x double, y double")
    stats = fit_statistics(df, ["g"], "y", "x")
    rows = {(r["g"], r["term"]): r for r in coefficient_table(stats, ["g"], "x").collect()}
    assert rows[("c", "x")]["estimate"] is None
    assert rows[("c", "(Intercept)")]["estimate"] == pytest.approx(2.0)
    assert rows[("c", "(Intercept)")]["std_error"] is None
    assert rows[("t", "x")]["estimate"] == pytest.approx(2.0)
    assert rows[("t", "x")]["p_value"] is None
    assert fit_bands(stats, ["g"]).count() == 0


def test_least_squares_agrees_with_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(3):
        x = rng.normal(size=40)
        y = 1.5 * g + 0.3 * x + rng.normal(scale=0.5, size=40)
        rows += [(g, float(a), float(b)) for a, b in zip(x, y)]
    df = spark.createDataFrame(rows, "g int, x double, y double")
    got = {r["g"]: (r["intercept"], r["slope"]) for r in fit_statistics(df, ["g"], "y", "x").collect()}
    for g in range(3):
        xs = np.array([r[1] for r in rows if r[0] == g])
        ys = np.array([r[2] for r in rows if r[0] == g])
        slope, intercept = np.polyfit(xs, ys, 1)
        assert got[g][0] == pytest.approx(intercept, rel=1e-9)
        assert got[g][1] == pytest.approx(slope, rel=1e-9)


def test_score_model_residuals_agree_with_numpy(spark):
    from votedelta.plans.models import score_model_residuals

    rng = np.random.default_rng(3)
    rows = []
    for party in ("D", "R"):
        x = rng.normal(size=12)
        y = 1.0 + 0.05 * x + rng.normal(scale=0.1, size=12)
        rows += [(party, float(a), float(b)) for a, b in zip(x, y)]
    rows += [("D", None, 1.0), ("O", 2.0, 1.0), ("O", 2.0, 3.0)]
    df = spark.createDataFrame(rows, "party string, plus_minus double, vote_ratio double")
    got = score_model_residuals(df).collect()
    assert len(got) == len(rows)
    for party in ("D", "R"):
        xs = np.array([r[1] for r in rows if r[0] == party and r[1] is not None])
        ys = np.array([r[2] for r in rows if r[0] == party and r[1] is not None])
        slope, intercept = np.polyfit(xs, ys, 1)
        for r in got:
            if r["party"] == party and r["plus_minus"] is not None:
                assert r["fitted"] == pytest.approx(intercept + slope * r["plus_minus"], rel=1e-9)
                assert r["residual"] == pytest.approx(r["vote_ratio"] - r["fitted"], abs=1e-12)
    assert all(r["fitted"] is None for r in got if r["plus_minus"] is None)
    assert {r["fitted"] for r in got if r["party"] == "O"} == {2.0}
