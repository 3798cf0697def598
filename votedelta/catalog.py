"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder that holds the Parquet
input tables (``state_codes``, ``house_precincts``, ``presidential_precincts``,
``county_returns``, ``positional_returns``, ``formatted_returns``,
``candidate_returns``, ``score_pages``) and returns the query's DataFrame,
using the default parameters below.  Jobs that store products write below
the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from votedelta.operators.aggregates import skipping_sum
from votedelta.plans import audits, contests, crosswalk, feeds, jobs, leaders, models, panel, ratios, scores
from votedelta.plans.parameters import FeedStates
from votedelta.session import materialize, shared_dir
from votedelta.sources import html_tables
from votedelta.sources.store import TableStore
from votedelta.sources.tables import Tables
from votedelta.streaming import positional as streaming_positional

# Default parameters of the named queries.
EARLIER_YEAR = 2016
LATER_YEAR = 2018
TREND_FIRST_YEAR = 2014
TREND_SECOND_YEAR = 2016
# The state that each single-state feed reports on, and the presidential
# candidate whose votes House leaders are compared with.
FEED_STATES = FeedStates(county="Liabel", positional="Quinwyn", formatted="Ashbel North")
PRESIDENTIAL_CANDIDATE = "vintallia"
ANCHOR_PARTY = "R"
# Election-night results are posted before this time; later posts are late.
REPORTING_CUTOFF = "2018-11-07 06:00:00"


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def store(spark: SparkSession) -> TableStore:
    return TableStore(spark, f"{shared_dir(spark)}/votedelta-store")


# Later-year feeds ---------------------------------------------------------

def conform_county_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.conform_county_feed(tables(spark, folder).county_returns,
                                     FEED_STATES.county)


def conform_positional_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.conform_positional_feed(tables(spark, folder).positional_returns,
                                         FEED_STATES.positional)


def conform_formatted_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.conform_formatted_feed(tables(spark, folder).formatted_returns,
                                        FEED_STATES.formatted)


def conform_candidate_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.conform_candidate_feed(tables(spark, folder).candidate_returns)


def combine_later_year_feeds(spark: SparkSession, folder: str) -> DataFrame:
    t, s = tables(spark, folder), FEED_STATES
    return feeds.combine_later_year_feeds(t.county_returns, t.positional_returns, t.formatted_returns,
                                          t.candidate_returns, s.county, s.positional, s.formatted,
                                          LATER_YEAR)


def positional_totals_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.positional_totals_as_of(tables(spark, folder).positional_returns,
                                         FEED_STATES.positional, REPORTING_CUTOFF)


def district_lead_changes(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.district_lead_changes(tables(spark, folder).positional_returns)


# Leaders and panel -------------------------------------------------------

def leading_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return leaders.leading_candidates(tables(spark, folder).house_precincts, EARLIER_YEAR)


def leaders_all_years(spark: SparkSession, folder: str) -> DataFrame:
    return leaders.leaders_all_years(tables(spark, folder).house_precincts)


def two_period_panel(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return panel.two_period_panel(leaders.leading_candidates(t.house_precincts, EARLIER_YEAR),
                                  combine_later_year_feeds(spark, folder), t.state_codes)


# Ratios ------------------------------------------------------------------

def state_party_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ratios.state_party_year_totals(two_period_panel(spark, folder))


def state_vote_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return ratios.state_vote_ratio(two_period_panel(spark, folder), EARLIER_YEAR, LATER_YEAR)


def district_vote_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return ratios.district_vote_ratio(two_period_panel(spark, folder), EARLIER_YEAR, LATER_YEAR)


def two_party_swing(spark: SparkSession, folder: str) -> DataFrame:
    return ratios.two_party_swing(two_period_panel(spark, folder), EARLIER_YEAR, LATER_YEAR)


def state_total_vote_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return ratios.state_total_vote_ratio(two_period_panel(spark, folder), EARLIER_YEAR, LATER_YEAR)


def state_ratio_without_each_district(spark: SparkSession, folder: str) -> DataFrame:
    return ratios.state_ratio_without_each_district(two_period_panel(spark, folder),
                                                    EARLIER_YEAR, LATER_YEAR)


def district_ratio_leaders_both_years(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return ratios.district_ratio_leaders_both_years(
        leaders.leading_candidates(t.house_precincts, EARLIER_YEAR),
        combine_later_year_feeds(spark, folder), t.state_codes, EARLIER_YEAR, LATER_YEAR)


def contest_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    return ratios.contest_coverage_report(two_period_panel(spark, folder), EARLIER_YEAR, LATER_YEAR)


def contested_districts(spark: SparkSession, folder: str) -> DataFrame:
    return ratios.contested_districts(district_vote_ratio(spark, folder))


def district_ordering(spark: SparkSession, folder: str) -> DataFrame:
    return ratios.district_ordering(contested_districts(spark, folder))


def nested_district_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.publish_nested_district_ratios(contested_districts(spark, folder), store(spark))


def states_at_or_above_parity(spark: SparkSession, folder: str) -> DataFrame:
    return ratios.states_at_or_above_parity(state_vote_ratio(spark, folder))


def earlier_period_state_ratios(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    both = leaders.leaders_for_years(t.house_precincts, [TREND_FIRST_YEAR, TREND_SECOND_YEAR])
    return ratios.earlier_period_state_ratios(both, t.state_codes, TREND_FIRST_YEAR,
                                              TREND_SECOND_YEAR)


def consecutive_period_district_ratios(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return ratios.consecutive_period_district_ratios(t.house_precincts, t.state_codes)


def state_ratio_with_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Districts without a Democrat or a Republican in the earlier year are left out."""
    t = tables(spark, folder)
    return ratios.state_ratio_with_exclusions(
        two_period_panel(spark, folder), ratios.uncontested_districts(t.house_precincts, t.state_codes, EARLIER_YEAR),
        EARLIER_YEAR, LATER_YEAR)


# Contests ----------------------------------------------------------------

def precinct_split_tickets(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return contests.precinct_split_tickets(t.house_precincts, t.presidential_precincts, EARLIER_YEAR)


def outraised_winners(spark: SparkSession, folder: str) -> DataFrame:
    return contests.outraised_winners(tables(spark, folder).candidate_returns)


def seat_flips(spark: SparkSession, folder: str) -> DataFrame:
    t, s = tables(spark, folder), FEED_STATES
    later = feeds.combine_later_year_feeds(t.county_returns, t.positional_returns, t.formatted_returns, t.candidate_returns,
                                           s.county, s.positional, s.formatted, LATER_YEAR, skipping_sum)
    return contests.seat_flips(t.house_precincts, later, district_vote_ratio(spark, folder), EARLIER_YEAR)


def returning_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return contests.returning_candidates(tables(spark, folder).house_precincts, combine_later_year_feeds(spark, folder), LATER_YEAR)


def electoral_path(spark: SparkSession, folder: str) -> DataFrame:
    return contests.electoral_path(combine_later_year_feeds(spark, folder), tables(spark, folder).candidate_returns)


# Crosswalk and ticket gap ------------------------------------------------

def county_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    return crosswalk.county_crosswalk(tables(spark, folder).house_precincts)


def county_straddle_report(spark: SparkSession, folder: str) -> DataFrame:
    return crosswalk.county_straddle_report(county_crosswalk(spark, folder))


def presidential_county_totals(spark: SparkSession, folder: str) -> DataFrame:
    return crosswalk.presidential_county_totals(tables(spark, folder).presidential_precincts)


def presidential_by_district(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return crosswalk.presidential_by_district(t.presidential_precincts,
                                              crosswalk.county_crosswalk(t.house_precincts),
                                              PRESIDENTIAL_CANDIDATE, EARLIER_YEAR)


def ticket_gap(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return crosswalk.ticket_gap(leaders.leading_candidates(t.house_precincts, EARLIER_YEAR),
                                t.state_codes, presidential_by_district(spark, folder), ANCHOR_PARTY)


# Scores ------------------------------------------------------------------

def html_tables_extract(spark: SparkSession, folder: str) -> DataFrame:
    return html_tables.html_tables_extract(tables(spark, folder).score_pages)


def legislator_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scores.legislator_scores(tables(spark, folder).score_pages)


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    pages = tables(spark, folder).score_pages
    return scores.score_drift(scores.legislator_scores(pages), pages)


def _contested_from(spark: SparkSession, folder: str, earlier_leaders: DataFrame) -> DataFrame:
    t = tables(spark, folder)
    built = panel.two_period_panel(earlier_leaders, combine_later_year_feeds(spark, folder), t.state_codes)
    return ratios.contested_districts(ratios.district_vote_ratio(built, EARLIER_YEAR, LATER_YEAR))


def _scored_from(spark: SparkSession, folder: str, contested: DataFrame, page_id: int | None = None) -> DataFrame:
    return scores.scored_ratios(contested, scores.page_scores(tables(spark, folder).score_pages, page_id))


def scored_ratios(spark: SparkSession, folder: str, page_id: int | None = None) -> DataFrame:
    return _scored_from(spark, folder, contested_districts(spark, folder), page_id)


def party_ratio_range(spark: SparkSession, folder: str) -> DataFrame:
    return scores.party_ratio_range(scored_ratios(spark, folder), ANCHOR_PARTY)


def ratios_with_gap(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier-year leaders feed both the panel and the ticket gap, so
    they are computed once and checkpointed rather than scanned twice."""
    t = tables(spark, folder)
    lead = materialize(leaders.leading_candidates(t.house_precincts, EARLIER_YEAR))
    ranged = scores.party_ratio_range(_scored_from(spark, folder, _contested_from(spark, folder, lead)),
                                      ANCHOR_PARTY)
    gaps = crosswalk.ticket_gap(lead, t.state_codes, presidential_by_district(spark, folder), ANCHOR_PARTY)
    return scores.ratios_with_gap(ranged, gaps)


# Models ------------------------------------------------------------------

def score_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.score_model(scored_ratios(spark, folder))


def score_model_without_each_state(spark: SparkSession, folder: str) -> DataFrame:
    return models.score_model_without_each_state(scored_ratios(spark, folder))


def score_model_wide(spark: SparkSession, folder: str) -> DataFrame:
    return models.score_model_wide(scored_ratios(spark, folder))


def score_model_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """The scored ratios feed both the fit and the rows it is applied to,
    so they are checkpointed once instead of computed twice."""
    return models.score_model_residuals(materialize(scored_ratios(spark, folder)))


def model_headlines(spark: SparkSession, folder: str) -> DataFrame:
    return models.model_headlines(score_model(spark, folder))


def score_trend_bands(spark: SparkSession, folder: str) -> DataFrame:
    return models.score_trend_bands(scored_ratios(spark, folder))


def gap_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.gap_model(ratios_with_gap(spark, folder))


def gap_model_without_each_state(spark: SparkSession, folder: str) -> DataFrame:
    return models.gap_model_without_each_state(ratios_with_gap(spark, folder))


def score_and_gap_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.score_and_gap_model(ratios_with_gap(spark, folder))


def _model_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the score and the gap model, which rest on the same contested
    districts, stored once."""
    t = tables(spark, folder)
    lead = materialize(leaders.leading_candidates(t.house_precincts, EARLIER_YEAR))
    scored = materialize(_scored_from(spark, folder, _contested_from(spark, folder, lead)))
    gaps = crosswalk.ticket_gap(lead, t.state_codes, presidential_by_district(spark, folder), ANCHOR_PARTY)
    return scored, scores.ratios_with_gap(scores.party_ratio_range(scored, ANCHOR_PARTY), gaps)


def model_bootstrap_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return models.model_bootstrap_intervals(*_model_inputs(spark, folder))


def outlier_resistant_models(spark: SparkSession, folder: str) -> DataFrame:
    return models.outlier_resistant_models(*_model_inputs(spark, folder))


def gap_trend_bands(spark: SparkSession, folder: str) -> DataFrame:
    return models.gap_trend_bands(ratios_with_gap(spark, folder))


# Audits ------------------------------------------------------------------

def party_label_codes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.party_label_codes(tables(spark, folder).house_precincts)


def candidate_name_reorder(spark: SparkSession, folder: str) -> DataFrame:
    return audits.candidate_name_reorder(tables(spark, folder).formatted_returns)


def late_precinct_reports(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_precinct_reports(tables(spark, folder).positional_returns, REPORTING_CUTOFF)


def state_postal_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return audits.state_postal_mismatch(t.house_precincts, t.state_codes)


def unmatched_panel_states(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unmatched_panel_states(combine_later_year_feeds(spark, folder),
                                         tables(spark, folder).state_codes)


def district_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.district_key_audit(tables(spark, folder).house_precincts)


def precinct_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.precinct_duplicate_report(tables(spark, folder).house_precincts)


# Batch and streaming jobs ------------------------------------------------

def quarantine_unparsed_votes(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.quarantine_votes(tables(spark, folder), store(spark))


def load_later_year_results(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_later_year_results(tables(spark, folder), store(spark),
                                        FEED_STATES, LATER_YEAR)


def rerun_later_year_load(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_later_year_results(tables(spark, folder), store(spark),
                                        FEED_STATES, LATER_YEAR)


def build_earlier_year_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.build_earlier_year_leaders(tables(spark, folder), store(spark), EARLIER_YEAR)


def publish_state_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.publish_state_ratios(tables(spark, folder), store(spark), FEED_STATES,
                                     EARLIER_YEAR, LATER_YEAR)


def publish_district_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.publish_district_ratios(tables(spark, folder), store(spark),
                                        FEED_STATES, EARLIER_YEAR, LATER_YEAR)


def publish_dashboard_charts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.publish_dashboard_charts(tables(spark, folder), store(spark), FEED_STATES, PRESIDENTIAL_CANDIDATE,
                                         EARLIER_YEAR, LATER_YEAR)


def allocate_presidential_votes(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.allocate_presidential_votes(tables(spark, folder), store(spark), PRESIDENTIAL_CANDIDATE, EARLIER_YEAR)


def scrape_score_pages(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.scrape_score_pages(tables(spark, folder), store(spark))


def member_score_history(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.publish_member_score_history(tables(spark, folder), store(spark))


def publish_score_model(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.publish_score_model(tables(spark, folder), store(spark), FEED_STATES,
                                    EARLIER_YEAR, LATER_YEAR)


def publish_gap_model(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.publish_gap_model(tables(spark, folder), store(spark), FEED_STATES,
                                  PRESIDENTIAL_CANDIDATE, EARLIER_YEAR, LATER_YEAR)


def stream_positional_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the streaming job over the positional feed until all available
    rows are processed, then returns the stored totals."""
    base = f"{shared_dir(spark)}/votedelta-stream"
    name = hashlib.sha1(folder.encode()).hexdigest()[:16]
    return streaming_positional.stream_positional_totals(
        spark, f"{folder.rstrip('/')}/positional_returns.parquet*", FEED_STATES.positional,
        TableStore(spark, f"{base}/{name}/tables"), f"{base}/{name}/checkpoint")
