"""Property tests: results match a brute-force Python computation and do
not depend on row order or partitioning.

All states, candidates, counts and files here are made up for the tests.
"""

from collections import defaultdict
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from votedelta.operators.regression import leave_one_out_statistics
from votedelta.plans import leaders, ratios
from votedelta.sources import schemas

ROWS = st.lists(
    st.tuples(
        st.sampled_from([2014, 2016]),
        st.sampled_from(["Alpha", "Beta"]),
        st.sampled_from(["1", "2", None]),
        st.sampled_from(["ann", "bob", "cy"]),
        st.sampled_from(["Democratic", "dfl", "Republican", ",x", "green", None]),
        st.one_of(st.none(), st.integers(0, 50)),
    ),
    min_size=1, max_size=40)


def _loose(label):
    if label and label[0] in "Dd,":
        return "D"
    if label and label[0] in "Rr":
        return "R"
    return "O"


def _brute_leaders(rows):
    totals = defaultdict(list)
    for year, state, district, cand, party, votes in rows:
        totals[(year, state, district, cand, _loose(party))].append(votes)
    cand_totals = {k: (None if any(v is None for v in vs) else sum(vs)) for k, vs in totals.items()}
    groups = defaultdict(list)
    for (year, state, district, cand, party), total in cand_totals.items():
        groups[(year, state, district, party)].append((cand, total))
    out = []
    for (year, state, district, party), members in groups.items():
        if any(t is None for _, t in members):
            continue
        top = max(t for _, t in members)
        out += [(year, state, district, c, party, t) for c, t in members if t == top]
    return sorted(out, key=str)


def _frame(spark, rows, partitions):
    full = [(y, "US House", s, "AA", d, "c", f"p{i}", c, p, v) for i, (y, s, d, c, p, v) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.HOUSE_PRECINCTS).repartition(partitions)


@settings(max_examples=15, deadline=None)
@given(ROWS, st.integers(1, 5))
def test_leaders_match_brute_force_for_any_partitioning(spark, rows, partitions):
    got = leaders.leaders_all_years(_frame(spark, rows, partitions))
    assert sorted((tuple(r) for r in got.collect()), key=str) == _brute_leaders(rows)
    reversed_rows = leaders.leaders_all_years(_frame(spark, list(reversed(rows)), partitions + 1))
    assert sorted((tuple(r) for r in reversed_rows.collect()), key=str) == _brute_leaders(rows)


# Panel rows (year, state, district, party, votes); "Hot" is drawn far more
# often than the other states, so one state holds most of the rows.
PANEL_ROWS = st.lists(
    st.tuples(
        st.sampled_from([2016, 2018]),
        st.sampled_from(["Hot", "Hot", "Hot", "Hot", "Cold"]),
        st.sampled_from(["1", "2", "3", None]),
        st.sampled_from(["D", "R", "O"]),
        st.one_of(st.none(), st.integers(0, 60)),
    ),
    min_size=1, max_size=50)


def _hundredths(later, earlier):
    """round(later / earlier, 2) * 100, half to even, on the integers."""
    if later is None or earlier is None or earlier == 0:
        return None
    return round(Fraction(100 * later, earlier))


def _strict(votes):
    return None if any(v is None for v in votes) else sum(votes)


def _state_ratio(rows, state, party):
    earlier = [v for y, s, _, p, v in rows if (s, p, y) == (state, party, 2016)]
    later = [v for y, s, _, p, v in rows if (s, p, y) == (state, party, 2018)]
    if not earlier or not later:
        return None, False
    return _hundredths(_strict(later), _strict(earlier)), True


def _brute_without_each_district(rows):
    out = {}
    for state, district, party in {(s, d, p) for _, s, d, p, _ in rows if p != "O"}:
        full, present = _state_ratio(rows, state, party)
        if not present:
            continue
        rest, _ = _state_ratio([r for r in rows if not (r[1] == state and r[2] == district)], state, party)
        out[(state, party, district)] = (
            None if full is None else full / 100, None if rest is None else rest / 100,
            None if full is None or rest is None else (full - rest) / 100)
    return out


def _panel_frame(spark, rows, partitions):
    full = [(y, s, d, f"c{i}", p, v, "HT" if s == "Hot" else "CD",
             f"{'HT' if s == 'Hot' else 'CD'}-{d if d is not None else 'NA'}")
            for i, (y, s, d, p, v) in enumerate(rows)]
    schema = ("year int, state string, district string, candidate string, party string, "
              "candidate_votes bigint, state_abbrev string, state_district string")
    return spark.createDataFrame(full, schema).repartition(partitions)


@settings(max_examples=15, deadline=None)
@given(PANEL_ROWS, st.integers(1, 5))
def test_state_ratio_without_each_district_matches_brute_force(spark, rows, partitions):
    got = ratios.state_ratio_without_each_district(_panel_frame(spark, rows, partitions)).collect()
    assert {(r["state"], r["party"], r["district"]): (r["vote_ratio"], r["ratio_without"], r["shift"])
            for r in got} == _brute_without_each_district(rows)
    assert len(got) == len({(r["state"], r["party"], r["district"]) for r in got})


# (party, state, x, y) rows with repeated and tied x values, and an empty y
# now and then; the values are made up for the test.
FIT_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["D", "R"]),
        st.sampled_from(["Hot", "Hot", "Hot", "Mid", "Cold"]),
        st.sampled_from([-1.0, 0.0, 0.5, 2.0, 3.25]),
        st.one_of(st.none(), st.floats(-5, 5, allow_nan=False)),
    ),
    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(FIT_ROWS, st.integers(1, 5))
def test_leave_one_out_fit_matches_refits(spark, rows, partitions):
    df = spark.createDataFrame(rows, "party string, state string, x double, y double").repartition(partitions)
    got = leave_one_out_statistics(df, ["party"], "state", "y", "x").collect()
    cells = {(p, s) for p, s, _, y in rows if y is not None}
    assert {(r["party"], r["state"]) for r in got} == cells
    for r in got:
        pts = [(x, y) for p, s, x, y in rows if p == r["party"] and s != r["state"] and y is not None]
        assert r["n"] == len(pts)
        xs = [x for x, _ in pts]
        if len(pts) < 2 or max(xs) == min(xs):
            assert r["slope"] is None
            continue
        mx = sum(xs) / len(xs)
        my = sum(y for _, y in pts) / len(pts)
        sxx = sum((x - mx) ** 2 for x in xs)
        slope = sum((x - mx) * (y - my) for x, y in pts) / sxx
        assert abs(r["slope"] - slope) <= 1e-7 * max(1.0, abs(slope))
        assert abs(r["intercept"] - (my - slope * mx)) <= 1e-7 * max(1.0, abs(my - slope * mx))
