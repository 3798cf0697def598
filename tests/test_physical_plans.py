"""Physical plans: filters and column pruning reach the scans, no query
needs a cartesian product, and Python runs only in the HTML table scan."""

import os

import pytest

from votedelta import catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


ANALYSES = ["state_vote_ratio", "district_vote_ratio", "contested_districts", "ticket_gap",
            "presidential_by_district", "consecutive_period_district_ratios", "precinct_duplicate_report",
            "score_model", "gap_model", "gap_trend_bands", "state_ratio_without_each_district",
            "district_ratio_leaders_both_years", "contest_coverage_report", "gap_model_without_each_state",
            "score_model_without_each_state"]


@pytest.mark.parametrize("name", ANALYSES)
def test_no_cartesian_products(spark, folder, name):
    plan = _plan(getattr(catalog, name)(spark, folder))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["state_vote_ratio", "district_vote_ratio", "ticket_gap", "leading_candidates",
                                  "state_ratio_without_each_district", "district_ratio_leaders_both_years",
                                  "contest_coverage_report"])
def test_no_python_outside_html_scan(spark, folder, name):
    plan = _plan(getattr(catalog, name)(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_filters_and_columns_reach_the_archive_scan(spark, folder):
    df = catalog.leading_candidates(spark, folder)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "house_precincts" in line and "FileScan" in line]
    assert scans
    scan = scans[0]
    assert "EqualTo(year,2016)" in scan and "EqualTo(office,US House)" in scan
    assert "precinct:" not in scan and "county_name" not in scan


def test_presidential_votes_are_summed_per_county_before_the_fan_out(spark, folder):
    df = catalog.presidential_by_district(spark, folder)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftOuter")
    assert "Aggregate [state_postal" in plan[join_at:]


def test_lookup_is_broadcast_after_size_check(spark, folder):
    plan = _plan(catalog.two_period_panel(spark, folder))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("name", ["leading_candidates", "precinct_duplicate_report", "presidential_county_totals",
                                  "county_crosswalk"])
def test_raw_rows_are_combined_before_the_shuffle(spark, folder, name):
    plan = _plan(getattr(catalog, name)(spark, folder))
    first_exchange = plan.rfind("Exchange hashpartitioning")
    assert first_exchange >= 0
    # the deepest exchange is printed last; an aggregate below it runs map-side
    assert "HashAggregate" in plan[first_exchange:]


def test_duplicate_report_holds_no_texts_of_its_rows(spark, folder):
    plan = _plan(catalog.precinct_duplicate_report(spark, folder))
    keys = [line for line in plan.splitlines() if "Aggregate(keys=" in line]
    assert keys and not any("precinct#" in line or "candidate_normalized#" in line for line in keys)


@pytest.mark.parametrize("name", ["state_ratio_without_each_district", "gap_model_without_each_state",
                                  "score_model_without_each_state"])
def test_leave_one_out_windows_run_over_aggregated_cells(spark, folder, name):
    lines = _plan(getattr(catalog, name)(spark, folder)).splitlines()
    top_window = next(i for i, line in enumerate(lines) if "Window [" in line)
    below = [line.strip(" :+-") for line in lines[top_window + 1:]]
    exchange = next(i for i, line in enumerate(below) if line.startswith("Exchange"))
    # the rows the window shuffles are the output of an aggregate, not raw rows
    feeding = next(line for line in below[exchange + 1:] if not line.startswith(("Project", "Filter")))
    assert feeding.startswith("HashAggregate")
