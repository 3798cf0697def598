"""Who won, against whom, and with whose voters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.functions.party import LOOSE_RULES, STRICT_RULES, party_code_sql
from votedelta.functions.sql import literal
from votedelta.functions.text import bare_name_sql
from votedelta.operators.aggregates import skipping_sum
from votedelta.plans.crosswalk import PRESIDENT_OFFICE
from votedelta.plans.leaders import HOUSE_OFFICE

PRECINCT = ["state_postal", "county_name", "precinct"]


def precinct_split_tickets(house_precincts: DataFrame, presidential_precincts: DataFrame, year: int = 2016) -> DataFrame:
    """Precincts with returns of both offices, with each major party's votes and
    whether voters backed one party for the House and the other for President.

    ``split`` is false where either office is tied, and NULL where the House race
    lacks a party.  Missing counts are skipped.  A NULL county matches nothing.

    Rows of both offices go through one aggregate, each with its votes in its own
    columns, so no House row meets a presidential one and none counts twice.
    """
    def rows(returns: DataFrame, office: str, district: str) -> DataFrame:
        return returns.where(f"year = {int(year)} AND office = {literal(office)} AND county_name IS NOT NULL").selectExpr(
            *PRECINCT, f"{literal(office)} = {literal(HOUSE_OFFICE)} AS house", f"{district} AS district",
            f"{party_code_sql('party', LOOSE_RULES)} AS party", "votes")

    def votes(house: bool, party: str) -> str:
        return f"coalesce(sum(votes) FILTER (WHERE {'' if house else 'NOT '}house AND party = '{party}'), 0L)"

    both = rows(house_precincts, HOUSE_OFFICE, "district").union(rows(presidential_precincts, PRESIDENT_OFFICE, "CAST(NULL AS STRING)"))
    found = both.where("state_postal IS NOT NULL AND precinct IS NOT NULL").groupBy(*PRECINCT).agg(
        F.expr("sort_array(collect_set(district))").alias("districts"),
        *(F.expr(votes(house, party)).alias(f"{office}_{party.lower()}") for house, office in ((True, "house"), (False, "president")) for party in "DR"),
        F.expr("bool_or(house) AND bool_or(NOT house)").alias("_both"),
        F.expr("bool_or(house AND party = 'D') AND bool_or(house AND party = 'R')").alias("_contested"))
    split = "CASE WHEN _contested THEN sign(house_d - house_r) * sign(president_d - president_r) < 0 END AS split"
    return found.where("_both").selectExpr(*PRECINCT, "districts", "house_d", "house_r", "president_d", "president_r", split)


def outraised_winners(candidate_returns: DataFrame, times: int = 2) -> DataFrame:
    """Losing candidates who raised at least ``times`` the money of a winner of the
    other major party, and more than it.

    A winner has the most votes in the district, ties included.  Rows without
    votes are left out, equal rows count once, and NULL money gives no row.
    Losers are only matched with winners of their district, and only with those
    of the other party.
    """
    ranked = candidate_returns.where("votes IS NOT NULL").distinct().selectExpr(
        "state", "district", "candidate", f"{party_code_sql('party', STRICT_RULES)} AS party", "money_raised", "votes",
        "votes = max(votes) OVER (PARTITION BY state, district) AS won").where("party <> 'O' AND money_raised IS NOT NULL")

    def named(name: str) -> list[str]:
        return [f"candidate AS {name}", f"party AS {name}_party", f"money_raised AS {name}_money", f"votes AS {name}_votes"]

    losers = ranked.where("NOT won").selectExpr("state", "district", *named("loser"), "if(party = 'D', 'R', 'D') AS winner_party")
    winners = ranked.where("won").selectExpr("state", "district", *named("winner"))
    return losers.join(winners, ["state", "district", "winner_party"]).where(
        f"loser_money > winner_money AND loser_money >= {int(times)} * winner_money").select(
        "state", "district", "loser", "loser_party", "loser_money", "loser_votes", "winner", "winner_party", "winner_money", "winner_votes")


def _winners(candidates: DataFrame, name: str) -> DataFrame:
    """Per district the party code of the candidate with the most votes; NULL if
    candidates of several codes share the top."""
    best = candidates.where("district IS NOT NULL").groupBy("state", "district", "party").agg(F.max("votes").alias("votes"))
    return best.groupBy("state", "district").agg(
        F.max("votes").alias("_top"), F.expr("collect_list(struct(votes, party))").alias("_codes")).selectExpr(
        "state", "district", "filter(_codes, c -> c.votes = _top) AS _top_codes").selectExpr(
        "state", "district", f"CASE WHEN size(_top_codes) = 1 THEN _top_codes[0].party END AS {name}")


def seat_flips(house_precincts: DataFrame, later_candidates: DataFrame, district_ratios: DataFrame, earlier_year: int = 2016) -> DataFrame:
    """Per district with candidates in both years: the party that won the seat in
    each, whether it flipped, and both major parties' vote ratios.

    ``later_candidates`` come from ``combine_later_year_feeds`` with skipping sums,
    as missing counts are skipped here in both years.
    """
    rows = house_precincts.where(f"year = {int(earlier_year)} AND office = {literal(HOUSE_OFFICE)}").selectExpr(
        "state", "district", "candidate_normalized", f"{party_code_sql('party', LOOSE_RULES)} AS party", "votes")
    earlier = rows.groupBy("state", "district", "candidate_normalized", "party").agg(skipping_sum("votes").alias("votes"))
    later = later_candidates.selectExpr("state", "district", "party", "candidate_votes AS votes")
    ratios = district_ratios.where("party <> 'O'").groupBy("state", "district").agg(
        *(F.expr(f"max(vote_ratio) FILTER (WHERE party = '{party}')").alias(f"{party.lower()}_ratio") for party in "DR"))
    return _winners(earlier, "earlier_winner").join(_winners(later, "later_winner"), ["state", "district"]).join(
        ratios, ["state", "district"], "left").selectExpr(
        "state", "district", "earlier_winner", "later_winner", "earlier_winner <> later_winner AS flipped", "d_ratio", "r_ratio")


#: From this many letters on, names may differ by one letter.
LONG_NAME = 5


def returning_candidates(house_precincts: DataFrame, later_candidates: DataFrame, later_year: int = 2018) -> DataFrame:
    """Later-year major-party House candidates with their possible earlier runs in
    the same state for the same party, although feeds and years write names differently.

    The archive has surnames only, so a surname of n words is compared with the
    last n words of the later name.  From five letters on, one letter may be
    missing, added or replaced.  ``exact`` tells whether the names were equal.

    Names one letter apart are equal after leaving out at most one letter of each.
    So both sides are joined on these shortened names, and no candidate is paired
    with all others of the state.
    """
    later = later_candidates.where("party <> 'O'").groupBy("state", "district", "candidate", "party").agg(
        skipping_sum("candidate_votes").alias("later_votes")).selectExpr(
        "state", "party", "district AS later_district", "candidate AS later_candidate", "later_votes", f"split({bare_name_sql('candidate')}, ' ') AS _words")
    earlier = house_precincts.where(f"year < {int(later_year)} AND office = {literal(HOUSE_OFFICE)}").selectExpr(
        "year AS earlier_year", "state", "district AS earlier_district", "candidate_normalized AS earlier_candidate",
        f"{party_code_sql('party', LOOSE_RULES)} AS party", "votes").where("party <> 'O'").groupBy(
        "state", "party", "earlier_year", "earlier_district", "earlier_candidate").agg(skipping_sum("votes").alias("earlier_votes")).selectExpr(
        "*", f"{bare_name_sql('earlier_candidate')} AS _surname")

    def shortened(name: str) -> str:
        one_less = f"transform(sequence(1, length({name})), i -> if(substring({name}, i, 1) = ' ', {name}, concat(left({name}, i - 1), substring({name}, i + 1))))"
        return f"explode(array_distinct(array_append({one_less}, {name}))) AS _key"

    ends = later.selectExpr("*", "explode(transform(sequence(1, size(_words)), n -> array_join(slice(_words, -n, n), ' '))) AS _end").where("_end <> ''")
    pairs = ends.selectExpr("*", shortened("_end")).join(earlier.where("_surname <> ''").selectExpr("*", shortened("_surname")), ["state", "party", "_key"])
    return pairs.where(f"_end = _surname OR length(replace(_surname, ' ', '')) >= {LONG_NAME} AND levenshtein(_end, _surname) = 1").selectExpr(
        "state", "party", "later_district", "later_candidate", "later_votes", "earlier_year", "earlier_district", "earlier_candidate", "earlier_votes",
        "_end = _surname AS exact").distinct()


def electoral_path(later_candidates: DataFrame, candidate_returns: DataFrame) -> DataFrame:
    """The later-year House vote applied to the Electoral College: who would carry
    each state, and which state tips the majority.

    ``d_path`` is the number of electors of all states at least as Democratic as
    this one; ``tipping`` marks the state, or tied states, that take it past half.
    A state has two electors and one for each district, also for those that
    ``candidate_returns`` lists without any count.
    """
    counted = later_candidates.selectExpr("state", "district", "party", "candidate_votes AS votes", "true AS counted")
    uncounted = candidate_returns.where("votes IS NULL").selectExpr("state", "string(district)", "'O'", "NULL", "false")
    states = counted.union(uncounted).groupBy("state").agg(
        *(F.expr(f"coalesce(sum(votes) FILTER (WHERE party = '{party}'), 0L)").alias(f"{party.lower()}_votes") for party in "DR"),
        F.expr("2 + count(DISTINCT district)").alias("electors"), F.expr("bool_or(counted)").alias("_counted")).where("_counted")
    margins = states.selectExpr("*", "try_divide(double(d_votes - r_votes), d_votes + r_votes) AS margin")
    # One row per state, so these windows stay small whatever the input.
    paths = margins.selectExpr(
        "*", "CASE WHEN margin IS NOT NULL THEN sum(electors) OVER (ORDER BY margin DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS d_path",
        "sum(electors) OVER (PARTITION BY margin) AS _tied", "sum(electors) OVER () AS _all")
    return paths.selectExpr(
        "state", "d_votes", "r_votes", "margin", "CASE WHEN d_votes > r_votes THEN 'D' WHEN r_votes > d_votes THEN 'R' END AS winner",
        "electors", "d_path", "coalesce(2 * d_path > _all AND 2 * (d_path - _tied) <= _all, false) AS tipping")
