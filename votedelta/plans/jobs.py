"""Batch jobs that store the analyses' products.

Each job writes complete new versions through ``TableStore`` and returns its
main product read back from storage, so the returned rows are exactly the
stored ones.  A stored product that feeds a later step of the same job is
read back rather than recomputed, which also cuts the lineage there; an
intermediate that is not itself a product but feeds several steps is
checkpointed once instead.  Everything else stays in one lazy plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votedelta.functions.sql import literal
from votedelta.functions.text import district_key_sql
from votedelta.plans import crosswalk, feeds, leaders, models, panel, ratios, scores
from votedelta.plans.audits import quarantine_unparsed_votes
from votedelta.plans.parameters import FeedStates, LandedFeeds
from votedelta.session import materialize
from votedelta.sources import schemas
from votedelta.sources.fetch import fetch_pages, new_snapshots
from votedelta.sources.landed import read_comma_file, read_semicolon_file
from votedelta.sources.store import TableStore
from votedelta.sources.tables import Tables

CHART_COLUMNS = {"state": "STRING", "state_district": "STRING", "party": "STRING", "x": "DOUBLE", "vote_ratio": "DOUBLE",
                 "ratio_lower": "DOUBLE", "ratio_upper": "DOUBLE", "label": "STRING"}
CANDIDATE_TABLE = "later_year_candidates"
LEADERS_TABLE = "earlier_year_leaders"


def load_later_year_results(tables: Tables, store: TableStore, states: FeedStates,
                            year: int = 2018) -> DataFrame:
    """Read the four raw later-year feeds (each checked against its declared
    layout), conform and append them, stamp the year and replace the stored
    candidate table as a whole."""
    return store.publish_and_read(CANDIDATE_TABLE, _later(tables, states, year)).select(*feeds.STAMPED_COLUMNS)


def load_landed_results(spark: SparkSession, landed: LandedFeeds, store: TableStore, states: FeedStates,
                        year: int = 2018) -> DataFrame:
    """Load the later-year candidate table from raw files as they land.

    Every file's header is checked; a file with missing, renamed or swapped
    columns fails the job, and the stored table stays as it was.
    """
    combined = feeds.combine_later_year_feeds(
        read_comma_file(spark, landed.county, schemas.COUNTY_RETURNS, missing=None),
        read_semicolon_file(spark, landed.positional),
        read_comma_file(spark, landed.formatted, schemas.FORMATTED_RETURNS, missing=None),
        read_comma_file(spark, landed.candidate, schemas.CANDIDATE_RETURNS, line_sep="\r", missing=None),
        states.county, states.positional, states.formatted, year)
    return store.publish_and_read(CANDIDATE_TABLE, combined).select(*feeds.STAMPED_COLUMNS)


def build_earlier_year_leaders(tables: Tables, store: TableStore, year: int = 2016,
                               office: str = leaders.HOUSE_OFFICE) -> DataFrame:
    """Roll the precinct archive up to each party's leaders and replace the
    stored leaders table."""
    built = leaders.leading_candidates(tables.house_precincts, year, office)
    return store.publish_and_read(LEADERS_TABLE, built).select(*leaders.LEADER_COLUMNS)


def _later(tables: Tables, states: FeedStates, year: int) -> DataFrame:
    return feeds.combine_later_year_feeds(
        tables.county_returns, tables.positional_returns, tables.formatted_returns,
        tables.candidate_returns, states.county, states.positional, states.formatted, year)


def _panel(tables: Tables, states: FeedStates, earlier_year: int, later_year: int,
           panel_states: Sequence[str] | None = None, earlier: DataFrame | None = None) -> DataFrame:
    if earlier is None:
        earlier = leaders.leading_candidates(tables.house_precincts, earlier_year)
    return panel.two_period_panel(earlier, _later(tables, states, later_year), tables.state_codes,
                                  panel_states)


def publish_state_ratios(tables: Tables, store: TableStore, states: FeedStates,
                         earlier_year: int = 2016, later_year: int = 2018,
                         panel_states: Sequence[str] | None = None) -> DataFrame:
    """Panel, national state-ratio table and the same rows split by state."""
    stored_panel = store.publish_and_read(
        "two_period_panel", _panel(tables, states, earlier_year, later_year, panel_states))
    result = store.publish_and_read("state_ratios",
                                    ratios.state_vote_ratio(stored_panel, earlier_year, later_year))
    store.publish("state_ratios_by_state", result, partition_by=["state"])
    return result.select("state", "party", "vote_ratio", "label")


def _contested(tables: Tables, states: FeedStates, earlier_year: int, later_year: int,
               exclude_states: Sequence[str], exclude_districts: Sequence[str],
               earlier: DataFrame | None = None) -> DataFrame:
    district = ratios.district_vote_ratio(_panel(tables, states, earlier_year, later_year, None, earlier),
                                          earlier_year, later_year)
    return ratios.contested_districts(district, exclude_states, exclude_districts)


def publish_district_ratios(tables: Tables, store: TableStore, states: FeedStates,
                            earlier_year: int = 2016, later_year: int = 2018,
                            exclude_states: Sequence[str] = (),
                            exclude_districts: Sequence[str] = ()) -> DataFrame:
    """District ratios with minor parties, and the contested districts split
    by state for the per-state charts."""
    district = store.publish_and_read("district_ratios", ratios.district_vote_ratio(
        _panel(tables, states, earlier_year, later_year), earlier_year, later_year))
    contested = ratios.contested_districts(district, exclude_states, exclude_districts)
    return store.publish_and_read("contested_districts", contested, partition_by=["state"]).select(
        "state", "district", "state_district", "party", "vote_ratio", "district_number", "label")


def publish_dashboard_charts(tables: Tables, store: TableStore, states: FeedStates, candidate: str,
                             earlier_year: int = 2016, later_year: int = 2018,
                             exclude_states: Sequence[str] | None = None,
                             exclude_districts: Sequence[str] = ("WI-3", "TX-34"),
                             gap_exclude_states: Sequence[str] = ("Texas", "Arizona")) -> DataFrame:
    """The data of all dashboard charts, with the score model and its headline
    figures, from one run.

    All of them become readable with a single commit (``dashboard`` in the
    store), so a reader never combines charts of two runs.  Each input is listed
    once and each shared step stored once, so all charts rest on the same rows.
    The state chart leaves nothing out.  The others leave out ``exclude_states``
    (by default the formatted feed's state, whose districts were redrawn) and
    ``exclude_districts``, and the gap chart ``gap_exclude_states`` too.

    Returns the rows of the four charts, named in ``chart``.
    """
    codes, precincts = tables.state_codes, tables.house_precincts
    earlier = materialize(leaders.leading_candidates(precincts, earlier_year))
    built = materialize(panel.two_period_panel(earlier, _later(tables, states, later_year), codes))
    district = materialize(ratios.contested_districts(
        ratios.district_vote_ratio(built, earlier_year, later_year),
        [states.formatted] if exclude_states is None else exclude_states, exclude_districts))
    scored = materialize(scores.scored_ratios(district, scores.page_scores(tables.score_pages)))
    ranged = scores.party_ratio_range(scored)
    presidential = crosswalk.presidential_by_district(
        tables.presidential_precincts, crosswalk.county_crosswalk(precincts), candidate, earlier_year)
    gaps = crosswalk.ticket_gap(earlier, codes, presidential)
    model = materialize(models.score_model(scored))
    stored = store.publish_together("dashboard", {
        "state": ratios.state_vote_ratio(built, earlier_year, later_year),
        "district": district,
        "score": ranged.withColumn("x", F.col("plus_minus")),
        "gap": scores.ratios_with_gap(ranged, gaps, gap_exclude_states).withColumn("x", F.col("gap")),
        "score_model": model,
        "model_headlines": models.model_headlines(model),
    }, partition_by={"district": ["state"]})
    return dashboard_charts(stored)


def dashboard_charts(stored: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of all charts in one table; columns that a chart lacks are NULL."""
    charts = [stored[name].selectExpr(f"'{name}' AS chart", *(
        c if c in stored[name].columns else f"CAST(NULL AS {kind}) AS {c}" for c, kind in CHART_COLUMNS.items()))
        for name in ("state", "district", "score", "gap")]
    return reduce(DataFrame.unionByName, charts)


def publish_nested_district_ratios(contested: DataFrame, store: TableStore) -> DataFrame:
    """One stored product per state holding its ordered district ratios."""
    return store.publish_and_read("district_ratio_lists", ratios.nested_district_ratios(contested),
                                  partition_by=["state"]).select("state", "districts")


def scrape_score_pages(tables: Tables, store: TableStore, table_index: int = 2) -> DataFrame:
    """Parse every stored page into typed member scores and replace the
    stored score table."""
    parsed = scores.legislator_scores(tables.score_pages, table_index)
    return store.publish_and_read("legislator_scores", parsed).select(
        "page_id", "row_index", "member", "member_last", "state_district", "score", "margin",
        "plus_minus")


def publish_score_model(tables: Tables, store: TableStore, states: FeedStates,
                        earlier_year: int = 2016, later_year: int = 2018,
                        exclude_states: Sequence[str] = (),
                        exclude_districts: Sequence[str] = ()) -> DataFrame:
    """Scored ratios with ranges, the per-party score model, the headline
    row and the trend bands.  The scored ratios feed three products, so they
    are checkpointed once."""
    contested = _contested(tables, states, earlier_year, later_year, exclude_states, exclude_districts)
    scored = materialize(scores.scored_ratios(contested, scores.page_scores(tables.score_pages)))
    store.publish("scored_ratio_ranges", scores.party_ratio_range(scored))
    model = store.publish_and_read("score_model", models.score_model(scored))
    store.publish("model_headlines", models.model_headlines(model))
    store.publish("score_trend_bands", models.score_trend_bands(scored))
    return model.select("party", "baseline", "change_per_point")


def publish_gap_model(tables: Tables, store: TableStore, states: FeedStates, candidate: str,
                      earlier_year: int = 2016, later_year: int = 2018,
                      exclude_states: Sequence[str] = ()) -> DataFrame:
    """Crosswalk, presidential votes by district, ticket gaps, ratios with
    gap and the per-party gap coefficient table.  The earlier-year leaders
    feed both the gaps and the ratios, so they are checkpointed once."""
    cw = store.publish_and_read("county_crosswalk", crosswalk.county_crosswalk(tables.house_precincts))
    by_district = store.publish_and_read("presidential_by_district", crosswalk.presidential_by_district(
        tables.presidential_precincts, cw, candidate, earlier_year))
    earlier = materialize(leaders.leading_candidates(tables.house_precincts, earlier_year))
    gaps = store.publish_and_read("ticket_gap", crosswalk.ticket_gap(earlier, tables.state_codes, by_district))
    contested = _contested(tables, states, earlier_year, later_year, (), (), earlier)
    scored = scores.scored_ratios(contested, scores.page_scores(tables.score_pages))
    with_gap = store.publish_and_read(
        "ratios_with_gap", scores.ratios_with_gap(scores.party_ratio_range(scored), gaps, exclude_states))
    return store.publish_and_read("gap_model", models.gap_model(with_gap)).select(
        "party", "term", "estimate", "std_error", "statistic", "p_value")


def allocate_presidential_votes(tables: Tables, store: TableStore, candidate: str, year: int = 2016) -> DataFrame:
    """Presidential votes by district with every vote counted once, and the ticket
    gaps that follow from them, published together (``allocated_votes``).

    The job fails before anything is published if votes were lost or added.
    """
    votes, precincts = tables.presidential_precincts, tables.house_precincts
    allocated = materialize(crosswalk.allocated_presidential_votes(votes, precincts, year))
    if wrong := crosswalk.misplaced_votes(allocated, votes, year).take(5):
        raise ValueError(f"presidential votes do not add up: {wrong}")
    by_district = allocated.where(f"candidate_normalized = {literal(candidate)}").selectExpr(
        f"{district_key_sql('state_postal', 'district')} AS state_district", "votes AS presidential_votes")
    gaps = crosswalk.ticket_gap(leaders.leading_candidates(precincts, year), tables.state_codes, by_district)
    return store.publish_together("allocated_votes", {"votes": allocated, "ticket_gap": gaps})["votes"]


def quarantine_votes(tables: Tables, store: TableStore) -> DataFrame:
    """Store parsed House rows and, separately, rows whose count has no
    number; return all rows with their flag."""
    flagged = quarantine_unparsed_votes(tables.formatted_returns)
    stored = store.publish_and_read("formatted_votes_flagged", flagged)
    store.publish("quarantined_votes", stored.where("quarantined"))
    store.publish("parsed_votes", stored.where("NOT quarantined"))
    return stored.select(*flagged.columns)


def fetch_score_pages(urls: DataFrame, existing_pages: DataFrame, store: TableStore,
                      table: str = "score_pages") -> DataFrame:
    """Fetch each URL on the executors and store the pages as new snapshots.

    The stored page table gains the new snapshots and is published as one
    complete version; ``existing_pages`` only start it where nothing is stored
    yet.  The outcome of each URL of this run, with the error text of failed
    ones, is stored as ``fetch_outcomes``.  The new snapshot rows are returned.
    """
    if store.current_path(table):
        existing_pages = store.read(table)
    outcomes = store.publish_and_read("fetch_outcomes", fetch_pages(urls))
    fresh = new_snapshots(outcomes, existing_pages)
    added = store.publish_and_read("fetched_pages", fresh).select("page_id", "url", "fetched_at", "html")
    store.publish(table, existing_pages.select(*added.columns).unionByName(added))
    return added


def publish_member_score_history(tables: Tables, store: TableStore) -> DataFrame:
    """Replace the stored history of member scores by one of all snapshots."""
    pages = tables.score_pages
    return store.publish_and_read("member_score_history", scores.member_score_history(scores.legislator_scores(pages), pages)).select(
        "state_district", "member", "score", "margin", "plus_minus", "valid_from", "valid_to", "snapshots")
