"""The election analyses on small hand-built tables with edge cases.

All states, candidates, counts and files here are made up for the tests.
"""

import pytest

from votedelta.plans import crosswalk, feeds, leaders, models, panel, ratios, scores
from votedelta.sources import schemas

CODES = [("Alpha", "AA"), ("Beta", "BB")]


def house(spark, rows):
    """Rows of (year, state, district, county, candidate, party, votes) as
    House precinct returns; postal codes follow the state lookup."""
    postal = dict(CODES)
    full = [(y, "US House", s, postal.get(s, "ZZ"), d, c, f"p{i}", cand, party, v)
            for i, (y, s, d, c, cand, party, v) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.HOUSE_PRECINCTS)


def later(spark, rows):
    """Later-year candidate rows (state, district, candidate, party, votes)."""
    return spark.createDataFrame([(2018, *r) for r in rows], schemas.YEAR_CANDIDATE_TOTALS)


def codes(spark):
    return spark.createDataFrame(CODES, schemas.STATE_CODES)


def district_ratios_of(spark, earlier_rows, later_rows):
    lead = leaders.leading_candidates(house(spark, earlier_rows), 2016)
    built = panel.two_period_panel(lead, later(spark, later_rows), codes(spark))
    return ratios.district_vote_ratio(built, 2016, 2018), built


def test_earlier_year_cut_to_leaders_later_year_not(spark):
    dr, _ = district_ratios_of(
        spark,
        [(2016, "Alpha", "1", "c", "ann", "Democratic", 100), (2016, "Alpha", "1", "c", "bob", "democrat", 20)],
        [("Alpha", "1", "Ann", "D", 100), ("Alpha", "1", "Bob", "D", 20)])
    assert [(r["state_district"], r["party"], r["vote_ratio"]) for r in dr.collect()] == [("AA-1", "D", 1.2)]


def test_both_parties_and_both_years_required(spark):
    dr, _ = district_ratios_of(
        spark,
        [(2016, "Alpha", "1", "c", "ann", "D", 10), (2016, "Alpha", "2", "c", "cy", "R", 0)],
        [("Alpha", "1", "Ann", "D", 12), ("Alpha", "1", "Rex", "R", 5), ("Alpha", "2", "Cy", "R", 9)])
    got = {(r["state_district"], r["party"]): r["vote_ratio"] for r in dr.collect()}
    assert got == {("AA-1", "D"): 1.2, ("AA-2", "R"): None}
    assert ratios.contested_districts(dr).count() == 0


def test_district_text_and_null_district(spark):
    dr, _ = district_ratios_of(
        spark,
        [(2016, "Alpha", "01", "c", "ann", "D", 10), (2016, "Alpha", None, "c", "zed", "D", 4)],
        [("Alpha", "1", "Ann", "D", 12), ("Alpha", None, "Zed", "D", 6)])
    assert [(r["state_district"], r["vote_ratio"]) for r in dr.collect()] == [("AA-NA", 1.5)]


def test_state_known_in_one_year_only(spark):
    _, built = district_ratios_of(
        spark, [(2016, "Alpha", "1", "c", "ann", "D", 10)],
        [("Alpha", "1", "Ann", "D", 12), ("Beta", "1", "Bo", "D", 3), ("Gamma", "1", "Gu", "D", 3)])
    states = {r["state"] for r in built.collect()}
    assert states == {"Alpha", "Beta"}
    sr = {r["state"] for r in ratios.state_vote_ratio(built).collect()}
    assert sr == {"Alpha"}


def test_null_vote_removes_leader_group(spark):
    lead = leaders.leading_candidates(house(spark, [
        (2016, "Alpha", "1", "c", "ann", "D", 70), (2016, "Alpha", "1", "c2", "bea", "D", None),
        (2016, "Alpha", "2", "c", "cal", "R", 70), (2016, "Alpha", "2", "c", "dee", "r", 70),
        (2016, "Alpha", "2", "c", "eve", "R", 5), (2014, "Alpha", "2", "c", "old", "R", 99)]), 2016)
    assert sorted(r["candidate"] for r in lead.collect()) == ["cal", "dee"]


def test_contested_labels_numbers_and_ordering(spark):
    dr = spark.createDataFrame(
        [("Alpha", d, f"AA-{d}", p, v) for d in ["10", "9", "07"] for p, v in [("D", 1.18), ("R", 0.9)]]
        + [("Alpha", "9", "AA-9", "O", 2.0), ("Beta", "1", "BB-1", "D", None), ("Beta", "1", "BB-1", "R", 1.0)],
        "state string, district string, state_district string, party string, vote_ratio double")
    contested = ratios.contested_districts(dr, exclude_districts=["AA-10"])
    rows = {(r["state_district"], r["party"]): (r["district_number"], r["label"]) for r in contested.collect()}
    assert rows[("AA-07", "D")] == (7, "118%")
    assert rows[("BB-1", "D")] == (1, None)
    assert ("AA-10", "D") not in rows
    order = {(r["state"], r["district"]): r["district_rank"]
             for r in ratios.district_ordering(ratios.contested_districts(dr)).collect()}
    assert order[("Alpha", "07")] == 1 and order[("Alpha", "9")] == 2 and order[("Alpha", "10")] == 3
    excluded = ratios.contested_districts(dr, exclude_states=["Beta"])
    assert {r["state"] for r in excluded.collect()} == {"Alpha"}


def test_crosswalk_fans_out_whole_county_votes(spark):
    hp = house(spark, [(2016, "Alpha", "1", "A", "x", "D", 1), (2016, "Alpha", "2", "A", "x", "D", 1),
                       (2016, "Alpha", "2", "B", "x", "D", 1)])
    pres = spark.createDataFrame(
        [(2016, "US President", "AA", "A", "p1", "trump", "republican", 60),
         (2016, "US President", "AA", "A", "p2", "trump", "republican", 40),
         (2016, "US President", "AA", "B", "p3", "trump", "republican", 40),
         (2016, "US President", "AA", "C", "p4", "trump", "republican", 7),
         (2016, "President", "AA", "A", "p5", "trump", "republican", 1000),
         (2016, "US President", "AA", "A", "p6", "other", "democrat", 1000)], schemas.PRESIDENTIAL_PRECINCTS)
    cw = crosswalk.county_crosswalk(hp)
    got = {r["state_district"]: r["presidential_votes"]
           for r in crosswalk.presidential_by_district(pres, cw, "trump").collect()}
    assert got == {"AA-1": 100, "AA-2": 140, "AA-NA": 7}
    straddle = crosswalk.county_straddle_report(cw).collect()
    assert [(r["county_name"], r["districts"], list(r["district_list"])) for r in straddle] == [("A", 2, ["1", "2"])]


def test_two_scores_in_a_district_double_rows(spark):
    contested = spark.createDataFrame(
        [("Alpha", "1", "AA-1", "D", 1.1, 1, "110%"), ("Alpha", "1", "AA-1", "R", 0.9, 1, "90%")],
        "state string, district string, state_district string, party string, vote_ratio double, "
        "district_number int, label string")
    member_scores = spark.createDataFrame(
        [(1, 1, "M One", "One", "AA-1", 50.0, 1.0, 3.5), (1, 2, "M Two", "Two", "AA-1", 60.0, 2.0, -1.0),
         (1, 3, "M Three", "Three", "AA-9", 60.0, 2.0, -1.0)],
        "page_id long, row_index int, member string, member_last string, state_district string, "
        "score double, margin double, plus_minus double")
    scored = scores.scored_ratios(contested, member_scores)
    assert scored.count() == 4
    ranged = scores.party_ratio_range(scored).collect()
    assert len(ranged) == 6
    assert sum(r["party"] == "D" for r in ranged) == 2
    assert all(r["ratio_upper"] is None for r in ranged if r["party"] == "D")
    assert {(r["ratio_upper"], r["ratio_lower"]) for r in ranged if r["party"] == "R"} == {(1.1, 0.9)}


def test_model_headlines(spark):
    model = spark.createDataFrame([("D", 100.4, 0.8), ("R", 82.5, -0.2)], "party string, baseline double, change_per_point double")
    row = models.model_headlines(model).first()
    assert (row["d_baseline"], row["r_baseline"], row["relative_effect"]) == ("100%", "82%", 4)
    only_d = models.model_headlines(model.where("party = 'D'")).first()
    assert only_d["r_baseline"] is None and only_d["relative_effect"] is None
    flat = spark.createDataFrame([("D", 1.0, 0.8), ("R", 2.0, 0.0)], "party string, baseline double, change_per_point double")
    assert models.model_headlines(flat).first()["relative_effect"] is None


def test_score_model_constant_x(spark):
    scored = spark.createDataFrame(
        [("D", 1.0, 2.0), ("D", 3.0, 2.0), ("R", None, 1.0), ("R", 0.5, None)],
        "party string, vote_ratio double, plus_minus double")
    got = {r["party"]: (r["baseline"], r["change_per_point"]) for r in models.score_model(scored).collect()}
    assert got["D"] == (pytest.approx(200.0), None)
    assert got["R"] == (None, None)


def test_feeds_conform(spark):
    county = spark.createDataFrame(
        [("US Representative", "1", "A", "Jo Doe", "Democratic", 5), ("US Representative", "1", "B", "Jo Doe", "Democrat", None),
         ("US Representative", "01", "A", "Jo Doe", "Democratic", 2), ("US Representative", "2", "A", "Al", None, None),
         ("Secretary of State", "Statewide", "A", "Jo Doe", "Democratic", 9)], schemas.COUNTY_RETURNS)
    got = {(r["district"], r["candidate"], r["party"]): r["candidate_votes"]
           for r in feeds.conform_county_feed(county, "Alpha").collect()}
    assert got == {("1", "Jo Doe", "D"): 5, ("01", "Jo Doe", "D"): 2, ("2", "Al", "O"): 0}
    formatted = spark.createDataFrame(
        [("X", "Representative in Congress", "7th Congressional District", "DOE, JANE Q", "Democratic", "1,234"),
         ("Y", "Representative in Congress", "7th Congressional District", "DOE, JANE Q", "Democratic", "10"),
         ("X", "Representative in Congress", "12th Congressional District", "ROE JR, RICK", "Republican", "n/a"),
         ("X", "Governor", "Statewide", "DOE, JANE Q", "Democratic", "5")], schemas.FORMATTED_RETURNS)
    got = {(r["district"], r["candidate"]): r["candidate_votes"]
           for r in feeds.conform_formatted_feed(formatted, "Beta").collect()}
    assert got == {("7", " JANE Q DOE"): 1244, ("12", " RICK ROE "): None}


def test_window_range_equals_join_range(spark):
    rows = []
    for d in range(6):
        for party in ("D", "R", None):
            for pm in (1.5, -2.0, None):
                if (d + len(party or "")) % 3 == 0 and pm == -2.0:
                    continue
                rows.append(("Alpha", str(d), f"AA-{d}", party, None if d == 4 else 0.5 + d / 10 + (pm or 0) / 100,
                             "m", "l", 1.0, 2.0, pm))
    rows.append(("Alpha", "9", None, "R", 1.0, "m", "l", 1.0, 2.0, 3.0))
    scored = spark.createDataFrame(rows, "state string, district string, state_district string, party string, "
                                         "vote_ratio double, member string, member_last string, score double, "
                                         "margin double, plus_minus double")
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    by_window = sorted((tuple(r) for r in scores.party_ratio_range(scored).collect()), key=key)
    by_join = sorted((tuple(r) for r in scores.party_ratio_range_by_join(scored).collect()), key=key)
    assert len(by_window) > len(rows)
    assert by_window == by_join


def test_contest_coverage_flags_what_the_contested_filter_drops(spark):
    district, built = district_ratios_of(
        spark,
        [(2016, "Alpha", "1", "C1", "Ann", "DEM", 100), (2016, "Alpha", "1", "C1", "Bob", "REP", 80),
         (2016, "Alpha", "2", "C2", "Cid", "DEM", 50), (2016, "Beta", "1", "C3", "Dee", "REP", 70),
         (2016, "Beta", None, "C3", "Eve", "DEM", 10), (2016, "Beta", "3", "C4", "Fay", "GRN", 5)],
        [("Alpha", "1", "Ann", "D", 120), ("Alpha", "1", "Gus", "R", 90), ("Alpha", "2", "Hal", "R", 40),
         ("Beta", "1", "Ida", "R", 75), ("Beta", None, "Jo", "D", 12), ("Beta", "3", "Kim", "O", 6)])
    report = {r["state_district"]: r for r in ratios.contest_coverage_report(built).collect()}
    kept = {r["state_district"] for r in ratios.contested_districts(district).collect()}
    assert {k for k, r in report.items() if r["contested"]} == kept == {"AA-1"}
    assert report["AA-2"]["missing"] == ["D 2018", "R 2016"]
    assert report["BB-1"]["missing"] == ["D 2016", "D 2018"]
    assert report["BB-NA"]["missing"] == ["R 2016", "R 2018"]
    assert report["BB-3"]["missing"] == ["D 2016", "D 2018", "R 2016", "R 2018"]
