"""Leave-one-out analyses equal refitting or recomputing from scratch.

The gap model without each state is compared with the plain gap model run
on the rows of the other states; the district influence on state ratios is
checked on hand-built panels against the state ratio of the panel without
that district.
"""

import math
import os

import numpy as np

from votedelta import catalog
from votedelta.plans import models, ratios


def _close(a, b, rel=1e-7):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def _refit_all(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    got = {(r["party"], r["left_out_state"], r["term"]): r
           for r in models.gap_model_without_each_state(df).collect()}
    full = {(r["party"], r["term"]): r["estimate"] for r in models.gap_model(df).collect()}
    states = {(p, s) for p, s, _, y, x in rows
              if y is not None and x is not None and not math.isnan(y) and not math.isnan(x)}
    expected = {}
    for party, state in states:
        rest = df.where(f"NOT (party = '{party}' AND state = '{state}')").where(f"party = '{party}'")
        for r in models.gap_model(rest).collect():
            expected[(party, state, r["term"])] = r
    return got, expected, full


SCHEMA = "party string, state string, district string, vote_ratio double, gap double"


def test_gap_model_without_each_state_equals_refits(spark):
    rows = [
        # D: without E every gap is equal; state D's row has no ratio; a NaN ratio is skipped
        ("D", "A", "1", 1.10, 0.20), ("D", "A", "2", 0.95, 0.20), ("D", "B", "1", 1.30, 0.20),
        ("D", "B", "2", 1.05, 0.20), ("D", "C", "1", 0.80, 0.20), ("D", "C", "2", 0.90, 0.20),
        ("D", "D", "1", None, 0.40), ("D", "E", "1", 1.50, 0.90), ("D", "E", "2", 1.40, -0.30),
        ("D", "E", "3", float("nan"), 0.50),
        # R: one state with a NULL gap only, one state holding every pair
        ("R", "A", "1", 0.90, None), ("R", "B", "1", 0.70, 0.10), ("R", "B", "2", 0.85, 0.30),
        ("R", "B", "3", 0.95, 0.55), ("R", "B", "4", 0.60, -0.20),
    ]
    got, expected, full = _refit_all(spark, rows, SCHEMA)
    # R's only state leaves nothing to fit: no pairs, every figure NULL
    r_b = got.pop(("R", "B", "(Intercept)")), got.pop(("R", "B", "gap"))
    assert all(r["pairs"] == 0 and r["estimate"] is None and r["std_error"] is None for r in r_b)
    assert set(got) == set(expected)
    for key, want in expected.items():
        have = got[key]
        assert have["pairs"] == (sum(1 for p, s, _, y, x in rows if p == key[0] and s != key[1]
                                     and y is not None and x is not None
                                     and not math.isnan(y) and not math.isnan(x)))
        for col in ("estimate", "std_error", "statistic", "p_value"):
            assert _close(have[col], want[col]), (key, col, have[col], want[col])
        assert _close(have["full_estimate"], full[(key[0], key[2])])


def test_leave_one_out_keeps_precision_far_from_zero(spark):
    # a predictor with a large offset and a small spread
    rng = np.random.default_rng(7)
    rows = []
    for state in "ABCDEF":
        for k in range(6):
            x = 1.0e6 + float(rng.normal(0, 0.5))
            rows.append(("D", state, str(k), 0.9 + 0.01 * (x - 1.0e6) + float(rng.normal(0, 0.02)), x))
    got, expected, _ = _refit_all(spark, rows, SCHEMA)
    assert set(got) == set(expected)
    for key, want in expected.items():
        assert _close(got[key]["estimate"], want["estimate"], rel=1e-6), key


def test_gap_model_without_each_state_on_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(r["party"], r["state"], r["vote_ratio"], r["gap"])
            for r in catalog.ratios_with_gap(spark, folder).collect()
            if r["vote_ratio"] is not None and r["gap"] is not None]
    got = {(r["party"], r["left_out_state"], r["term"]): r
           for r in catalog.gap_model_without_each_state(spark, folder).collect()}
    assert got
    for (party, state, term), have in got.items():
        pts = np.array([(x, y) for p, s, y, x in rows if p == party and s != state])
        assert have["pairs"] == len(pts)
        if len(pts) < 3 or np.ptp(pts[:, 0]) == 0:
            continue
        slope, intercept = np.polyfit(pts[:, 0], pts[:, 1], 1)
        assert _close(have["estimate"], intercept if term == "(Intercept)" else slope, rel=1e-6)


def _panel(spark, rows):
    schema = ("year int, state string, district string, candidate string, party string, "
              "candidate_votes bigint, state_abbrev string, state_district string")
    return spark.createDataFrame(
        [(y, st, d, c, p, v, "XX", f"XX-{d if d is not None else 'NA'}") for y, st, d, c, p, v in rows],
        schema)


def test_state_ratio_without_each_district_equals_recomputing(spark):
    rows = [
        (2016, "S", "1", "a", "D", 100), (2018, "S", "1", "b", "D", 150),
        (2016, "S", "2", "c", "D", 200), (2018, "S", "2", "d", "D", 180),
        (2016, "S", None, "e", "D", 50), (2018, "S", "3", "f", "D", 70),
        (2016, "S", "1", "g", "R", 300), (2018, "S", "1", "h", "R", None),
        (2016, "S", "2", "i", "R", 120), (2018, "S", "2", "j", "R", 130),
        (2016, "S", "2", "k", "O", 10), (2018, "S", "2", "l", "O", 15),
        (2016, "T", "1", "m", "D", 10), (2018, "T", "1", "n", "D", 12),
        (2016, "U", "1", "o", "D", 10), (2016, "U", "2", "p", "D", 30), (2018, "U", "2", "q", "D", 33),
        (2014, "S", "1", "r", "D", 999),
    ]
    panel = _panel(spark, rows)
    got = {(r["state"], r["party"], r["state_district"]): r
           for r in ratios.state_ratio_without_each_district(panel).collect()}
    full = {(r["state"], r["party"]): r["vote_ratio"] for r in ratios.state_vote_ratio(panel).collect()}
    cells = {(st, p, f"XX-{d if d is not None else 'NA'}") for y, st, d, c, p, v in rows
             if p != "O" and y in (2016, 2018) and (st, p) in full}
    assert set(got) == cells
    for (state, party, key), r in got.items():
        rest = ratios.state_vote_ratio(panel.where(f"NOT (state_district = '{key}')"))
        without = [x["vote_ratio"] for x in rest.collect() if (x["state"], x["party"]) == (state, party)]
        assert r["vote_ratio"] == full[(state, party)]
        assert r["ratio_without"] == (without[0] if without else None), (state, party, key)
        if r["vote_ratio"] is not None and r["ratio_without"] is not None:
            assert math.isclose(r["shift"], r["vote_ratio"] - r["ratio_without"], abs_tol=1e-9)
        else:
            assert r["shift"] is None


def test_excluding_one_district_gives_its_ratio_without(spark):
    rows = [
        (2016, "S", "1", "a", "D", 100), (2018, "S", "1", "b", "D", 150),
        (2016, "S", "2", "c", "D", 200), (2018, "S", "2", "d", "D", 180),
        (2016, "S", "3", "e", "D", 40), (2018, "S", "3", "f", "D", None),
        (2016, "S", "1", "g", "R", 90), (2018, "S", "2", "h", "R", 95),
    ]
    panel = _panel(spark, rows)
    influence = ratios.state_ratio_without_each_district(panel).collect()
    assert influence
    for r in influence:
        excluded = ratios.state_vote_ratio(panel, exclude_districts=[r["state_district"]]).collect()
        found = [x["vote_ratio"] for x in excluded if (x["state"], x["party"]) == (r["state"], r["party"])]
        assert (found[0] if found else None) == r["ratio_without"], r


def test_score_model_without_each_state_on_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(r["party"], r["state"], r["vote_ratio"], r["plus_minus"])
            for r in catalog.scored_ratios(spark, folder).collect()
            if r["vote_ratio"] is not None and r["plus_minus"] is not None]
    got = catalog.score_model_without_each_state(spark, folder).collect()
    assert got
    full = {r["party"]: r for r in catalog.score_model(spark, folder).collect()}
    for have in got:
        assert _close(have["full_baseline"], full[have["party"]]["baseline"])
        assert _close(have["full_change_per_point"], full[have["party"]]["change_per_point"])
        pts = np.array([(x, y) for p, s, y, x in rows if p == have["party"] and s != have["left_out_state"]])
        assert have["pairs"] == len(pts)
        if len(pts) < 2 or np.ptp(pts[:, 0]) == 0:
            continue
        slope, intercept = np.polyfit(pts[:, 0], pts[:, 1], 1)
        assert _close(have["baseline"], 100 * intercept, rel=1e-6)
        assert _close(have["change_per_point"], 100 * slope, rel=1e-6)


def test_outlier_left_out_equals_a_refit(spark):
    from votedelta.operators.regression import fit_statistics, leave_one_out_statistics
    rows = [("p", "far", 400_000.0, 7.0)] + [("p", s, x, 2.0 * x + 1.15) for s, x in (("a", 0.1), ("b", 0.2), ("c", 0.4))]
    df = spark.createDataFrame(rows, "party string, state string, x double, y double")
    got = leave_one_out_statistics(df, ["party"], "state", "y", "x").where("state = 'far'").first()
    refit = fit_statistics(df.where("state <> 'far'"), ["party"], "y", "x").first()
    assert abs(got["slope"] - refit["slope"]) < 1e-9 and abs(got["intercept"] - refit["intercept"]) < 1e-9
    same = spark.createDataFrame([("p", "far", 9.0, 1.0), ("p", "a", 0.1, 1.0), ("p", "b", 0.1, 3.0)], df.schema)
    assert leave_one_out_statistics(same, ["party"], "state", "y", "x").where("state = 'far'").first()["slope"] is None
