"""County crosswalk, presidential votes by district and the ticket gap.

The crosswalk carries no weights: a county that touches k districts adds its
whole presidential vote to each of them, so district totals do not conserve
votes.  Presidential precinct rows are summed per county before the fan-out
join, which gives the same totals as joining every precinct row and touches
far fewer rows at the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.functions.sql import literal
from votedelta.functions.text import district_key_sql
from votedelta.operators.aggregates import skipping_sum, strict_sum
from votedelta.plans.leaders import HOUSE_OFFICE
from votedelta.plans.panel import attach_state_codes

PRESIDENT_OFFICE = "US President"


def county_crosswalk(house_precincts: DataFrame, office: str = "US House") -> DataFrame:
    """Distinct (state_postal, district, county_name) of House rows over all
    years; a NULL district is a value of its own."""
    return house_precincts.where(f"office = {literal(office)}").select(
        "state_postal", "district", "county_name").distinct()


def county_straddle_report(crosswalk: DataFrame) -> DataFrame:
    """Counties mapped to more than one district, with their district list."""
    return crosswalk.groupBy("state_postal", "county_name").agg(
        F.count(F.lit(1)).cast("long").alias("districts"),
        F.sort_array(F.collect_list("district")).alias("district_list"),
    ).where(F.col("districts") >= 2)


def presidential_county_totals(presidential_precincts: DataFrame,
                               office: str = PRESIDENT_OFFICE) -> DataFrame:
    """Strict presidential vote totals per year, state, county and candidate."""
    return presidential_precincts.where(F.col("office") == office).groupBy(
        "year", "state_postal", "county_name", "candidate_normalized").agg(
        strict_sum("votes").alias("county_votes"))


def presidential_by_district(presidential_precincts: DataFrame, crosswalk: DataFrame,
                             candidate: str, year: int = 2016,
                             office: str = PRESIDENT_OFFICE) -> DataFrame:
    """One candidate's votes mapped to House districts through the crosswalk.

    Counties match on (state_postal, county_name) with NULL matching NULL; an
    unmatched county lands under the key 'XX-NA'.
    """
    counties = presidential_precincts.where(
        f"candidate_normalized = {literal(candidate)} AND year = {int(year)} AND office = {literal(office)}"
    ).groupBy("state_postal", "county_name").agg(strict_sum("votes").alias("county_votes"))
    cw = crosswalk.selectExpr("state_postal AS _cw_state", "county_name AS _cw_county", "district")
    mapped = counties.join(
        cw, F.expr("state_postal <=> _cw_state AND county_name <=> _cw_county"), "left")
    return mapped.selectExpr(f"{district_key_sql('state_postal', 'district')} AS state_district",
                             "county_votes").groupBy("state_district").agg(
        strict_sum("county_votes").alias("presidential_votes"))


def allocated_presidential_votes(presidential_precincts: DataFrame, house_precincts: DataFrame, year: int = 2016,
                                 office: str = PRESIDENT_OFFICE) -> DataFrame:
    """Presidential votes by House district, with every vote counted once.

    A precinct's votes go to the districts of its own House rows, in proportion
    to the House votes there, and equally if there are none.  A precinct without
    House rows uses those of its county, and district NULL takes what even the
    county cannot place.  A NULL county matches nothing, and missing counts are
    skipped.

    Columns: state_postal, district, candidate_normalized and the unrounded votes.

    Both tables are summed first.  Each precinct then meets one row that lists
    its districts; what finds none is summed per county before it meets the
    county's row.
    """
    county, precinct = ["state_postal", "county_name"], ["state_postal", "county_name", "precinct"]
    house = house_precincts.where(f"year = {int(year)} AND office = {literal(HOUSE_OFFICE)} AND district IS NOT NULL").groupBy(*precinct, "district").agg(
        skipping_sum("votes").alias("votes"))

    def shares(keys: list[str], name: str) -> DataFrame:
        listed = house.groupBy(*keys, "district").agg(F.sum("votes").alias("votes")).groupBy(*keys).agg(
            F.sum("votes").alias("_all"), F.collect_list(F.struct("district", "votes")).alias("_parts"))
        return listed.selectExpr(*keys, f"""transform(_parts, p -> struct(p.district AS district,
            CASE WHEN _all = 0 THEN 1D / size(_parts) ELSE CAST(p.votes AS DOUBLE) / _all END AS share)) AS {name}""")

    cast = presidential_precincts.where(f"year = {int(year)} AND office = {literal(office)}").groupBy(*precinct, "candidate_normalized").agg(
        skipping_sum("votes").alias("votes")).join(shares(precinct, "_shares"), precinct, "left")
    own = cast.where("_shares IS NOT NULL").select("state_postal", "candidate_normalized", "votes", "_shares")
    rest = cast.where("_shares IS NULL").groupBy(*county, "candidate_normalized").agg(F.sum("votes").alias("votes")).join(
        shares(county, "_shares"), county, "left").selectExpr(
        "state_postal", "candidate_normalized", "votes",
        "coalesce(_shares, array(struct(CAST(NULL AS STRING) AS district, 1D AS share))) AS _shares")
    return own.unionByName(rest).selectExpr("state_postal", "candidate_normalized", "votes", "inline(_shares)").groupBy(
        "state_postal", "district", "candidate_normalized").agg(F.sum(F.expr("votes * share")).alias("votes"))


def misplaced_votes(allocated: DataFrame, presidential_precincts: DataFrame, year: int = 2016, office: str = PRESIDENT_OFFICE) -> DataFrame:
    """States and candidates whose allocated votes do not add up to those cast."""
    cast = presidential_precincts.where(f"year = {int(year)} AND office = {literal(office)}").selectExpr(
        "state_postal", "candidate_normalized", "CAST(coalesce(votes, 0L) AS DOUBLE) AS votes")
    both = cast.unionByName(allocated.selectExpr("state_postal", "candidate_normalized", "-votes AS votes"))
    return both.groupBy("state_postal", "candidate_normalized").agg(
        F.sum("votes").alias("missing"), F.sum(F.abs("votes")).alias("_size")).where("abs(missing) > 1e-9 * greatest(_size, 1D)").drop("_size")


def ticket_gap(earlier_leaders: DataFrame, state_codes: DataFrame,
               presidential: DataFrame, party: str = "R") -> DataFrame:
    """(House - President) / President for each district's leading candidate
    of ``party``; tied leaders give one row each, NULL for a zero or missing
    presidential total."""
    leaders = attach_state_codes(earlier_leaders.where(f"party = {literal(party)}"), state_codes)
    joined = leaders.join(presidential, "state_district", "inner")
    return joined.selectExpr(
        "state_district",
        "CASE WHEN presidential_votes <> 0 THEN try_divide(CAST(candidate_votes - presidential_votes AS DOUBLE), "
        "CAST(presidential_votes AS DOUBLE)) END AS gap")
