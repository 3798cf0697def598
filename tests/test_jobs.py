"""Batch jobs return (and store) exactly the rows of the analyses they run."""

import math
import os

import pytest

from votedelta import catalog
from votedelta.plans import crosswalk, jobs, ratios
from votedelta.sources.tables import Tables


def _bag(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) and not math.isnan(v) else v
    rows = [tuple(norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("job, analysis", [
    ("publish_score_model", "score_model"),
    ("publish_gap_model", "gap_model"),
    ("scrape_score_pages", "legislator_scores"),
    ("nested_district_ratios", "nested_district_ratios"),
])
def test_job_returns_analysis_rows(spark, folder, job, analysis):
    stored = getattr(catalog, job)(spark, folder)
    if job == analysis:
        from votedelta.plans import ratios
        direct = ratios.nested_district_ratios(catalog.contested_districts(spark, folder))
    else:
        direct = getattr(catalog, analysis)(spark, folder)
    assert stored.columns == direct.columns
    assert _bag(stored) == _bag(direct)


def test_score_job_stores_its_products(spark, folder):
    catalog.publish_score_model(spark, folder)
    store = catalog.store(spark)
    assert _bag(store.read("scored_ratio_ranges")) == _bag(catalog.party_ratio_range(spark, folder))
    assert _bag(store.read("model_headlines")) == _bag(catalog.model_headlines(spark, folder))
    assert store.read("score_trend_bands").count() == catalog.score_trend_bands(spark, folder).count()


def test_rerun_replaces_the_stored_table(spark, folder):
    first = catalog.load_later_year_results(spark, folder)
    again = catalog.rerun_later_year_load(spark, folder)
    current = catalog.store(spark).read("later_year_candidates")
    assert _bag(again) == _bag(first) == _bag(current.select(*first.columns))


def test_dashboard_charts_share_one_run(spark, folder):
    charts = catalog.publish_dashboard_charts(spark, folder)
    rows = charts.collect()
    stored = catalog.store(spark).read_together("dashboard")
    assert _bag(jobs.dashboard_charts(stored)) == _bag(charts)
    assert _bag(charts.where("chart = 'state'").select("state", "party", "vote_ratio", "label")) == _bag(catalog.state_vote_ratio(spark, folder))

    left_out = [catalog.FEED_STATES.formatted]
    district = ratios.contested_districts(catalog.district_vote_ratio(spark, folder), left_out, ["WI-3", "TX-34"])
    assert _bag(stored["district"].select(*district.columns)) == _bag(district)
    assert {r.state for r in rows if r.chart != "state"}.isdisjoint(left_out)
    shown = {r.state_district for r in rows if r.chart == "district"}
    for chart in ("score", "gap"):
        own = [r for r in rows if r.chart == chart]
        assert own and {r.state_district for r in own} <= shown
        assert all(r.label is None for r in own)
    assert {r.party for r in stored["score_model"].collect()} == {"D", "R"}
    assert stored["model_headlines"].count() == 1


def test_dashboard_exclusions_are_parameters(spark, folder):
    charts = jobs.publish_dashboard_charts(Tables(spark, folder), catalog.store(spark), catalog.FEED_STATES, catalog.PRESIDENTIAL_CANDIDATE,
                                           exclude_states=[], exclude_districts=[], gap_exclude_states=["no such state"])
    full = charts.where("chart = 'gap'").selectExpr("state_district", "party", "vote_ratio", "ratio_upper", "x AS gap")
    assert _bag(full) == _bag(catalog.ratios_with_gap(spark, folder).select(*full.columns))


def test_allocated_votes_are_published_with_their_gaps(spark, folder):
    catalog.allocate_presidential_votes(spark, folder)
    stored = catalog.store(spark).read_together("allocated_votes")
    assert stored["ticket_gap"].where("gap IS NOT NULL").count() > 0


def test_lost_votes_are_found(spark, folder):
    t = Tables(spark, folder)
    allocated = crosswalk.allocated_presidential_votes(t.presidential_precincts, t.house_precincts)
    assert crosswalk.misplaced_votes(allocated, t.presidential_precincts).count() == 0
    assert crosswalk.misplaced_votes(allocated.where("votes < 500"), t.presidential_precincts).count() > 0
