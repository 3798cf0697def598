"""Lead changes, split tickets and outraised winners on hand-built returns."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from votedelta.operators.replay import lead_changes
from votedelta.plans import contests, feeds
from votedelta.sources import schemas


def _replay(events):
    """Count everything anew at each moment."""
    found, last = [], None
    for now in sorted({at for at, _, _ in events}):
        totals = {who: 0 for _, who, _ in events}
        for at, who, votes in events:
            totals[who] += votes if at <= now else 0
        first, *rest = sorted(totals.items(), key=lambda t: -t[1])
        margin = first[1] - (rest[0][1] if rest else 0)
        if first[1] > 0 and margin > 0 and first[0] != last:
            last = first[0]
            found.append((now, last, first[1], margin))
    return found


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(0, 8), st.sampled_from("abcd"), st.integers(-3, 6)), max_size=25))
def test_leads_equal_a_replay(events):
    everyone = [(None, [(who, 0) for who in {who for _, who, _ in events}])]
    moments = [(now, [(who, votes) for at, who, votes in events if at == now]) for now in sorted({at for at, _, _ in events})]
    assert list(lead_changes(everyone + moments)) == _replay(events)


def test_district_lead_changes(spark):
    start = datetime(2018, 11, 6, 20)

    def row(minute, district, candidate, party, votes, office="U.S. Representative District 1"):
        fields = dict.fromkeys(schemas.POSITIONAL_RETURNS.fieldNames())
        return tuple((fields | {"office_name": office, "district": district, "candidate": candidate, "party_abbrev": party, "vote_subtotal": votes,
                                "reported_at": None if minute is None else start + timedelta(minutes=minute)}).values())

    rows = [row(0, 1, "A", "DFL", 0), row(1, 1, "A", "DFL", 5), row(2, 1, "B", "R", 5), row(3, 1, "B", "R", 1), row(3, 1, "A", "DFL", 1), row(4, 1, "B", "R", 2),
            row(4, 1, "B", "R", 2), row(5, 1, "A", "DFL", None), row(9, 2, "A", "DFL", 3), row(1, 2, "A", "R", 2), row(1, 3, "C", "R", 9, "U.S. Senator"), row(None, 1, "A", "DFL", 99)]
    returns = spark.createDataFrame(rows[::-1], schemas.POSITIONAL_RETURNS)
    found = feeds.district_lead_changes(returns.repartition(4))
    assert found.columns == ["district", "changed_at", "candidate", "party", "candidate_votes", "margin"]
    assert sorted(((r.changed_at - start).seconds // 60, *r[:1], *r[2:]) for r in found.collect()) == [
        (1, 1, "A", "D", 5, 5), (1, 2, "A", "R", 2, 2), (4, 1, "B", "R", 10, 4), (9, 2, "A", "D", 3, 1)]
    assert feeds.district_lead_changes(returns.limit(0)).count() == 0


def test_precinct_split_tickets(spark):
    def house(county, precinct, party, votes, district="1", year=2016, office="US House"):
        return year, office, "Alpha", "AA", district, county, precinct, "x", party, votes

    def president(county, precinct, party, votes):
        return 2016, "US President", "AA", county, precinct, "x", party, votes

    returns = spark.createDataFrame([
        house("c", "1", "democrat", 5), house("c", "1", "democrat", 5), house("c", "1", "republican", 9, "2"), house("c", "1", None, 90, None),
        house("c", "2", "democrat", None), house("c", "3", "democrat", 1), house("c", "3", "republican", 1), house(None, "1", "democrat", 1),
        house("c", "4", "democrat", 1), house("c", "1", "republican", 9, year=2014), house("c", "1", "republican", 9, office="US Senate")], schemas.HOUSE_PRECINCTS)
    presidents = spark.createDataFrame([
        president("c", "1", "democrat", 3), president("c", "1", "republican", 4), president("c", "2", "green", 1), president("c", "3", "democrat", 4),
        president(None, "1", "democrat", 1), president("c", "5", "democrat", 1)], schemas.PRESIDENTIAL_PRECINCTS)
    found = contests.precinct_split_tickets(returns, presidents).collect()
    assert sorted(tuple(r)[2:] for r in found) == [("1", ["1", "2"], 10, 9, 3, 4, True), ("2", ["1"], 0, 0, 0, 0, None), ("3", ["1"], 1, 1, 4, 0, False)]


def test_outraised_winners(spark):
    def row(district, name, party, votes, money):
        return None, "Alpha", district, name, name, party, votes, money

    rows = [row(1, "won", "Republican", 9, 5), row(1, "rich", "Democratic", 8, 10), row(1, "rich", "Democratic", 8, 10), row(1, "poor", "Democratic", 7, 9),
            row(1, "same side", "Republican", 3, 99), row(1, "third", "Third", 2, 99), row(1, "unknown", "Democratic", 1, None), row(1, "no count", "Democratic", None, 99),
            row(2, "tie D", "Democratic", 4, 0), row(2, "tie R", "Republican", 4, 0), row(2, "any sum", "Democratic", 1, 1), row(2, "none", "Republican", 1, 0),
            row(3, "third won", "Third", 9, 0), row(3, "lost", "Democratic", 1, 50)]
    found = contests.outraised_winners(spark.createDataFrame(rows, schemas.CANDIDATE_RETURNS)).collect()
    assert sorted((r.district, r.loser, r.winner) for r in found) == [(1, "rich", "won"), (2, "any sum", "tie R")]
