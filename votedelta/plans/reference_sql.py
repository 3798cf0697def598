"""Reference SQL (DuckDB dialect) for the queries that plain SQL can state.

Each constant computes one query's rows over views named like the input
tables.  The SQL is written independently of the DataFrame code, often by a
different route (for example summing precinct rows after the crosswalk
fan-out instead of before it), so that tests comparing the two catch a
misreading in either.  Queries that need HTML parsing or Student's t
quantiles have no constant here; their tests use hand-built inputs instead.
"""

from __future__ import annotations

EARLIER_YEAR = 2016
LATER_YEAR = 2018
REPORTING_CUTOFF = "2018-11-07 06:00:00"


def _party_strict(x: str) -> str:
    return f"(CASE WHEN substr({x}, 1, 1) = 'D' THEN 'D' WHEN substr({x}, 1, 1) = 'R' THEN 'R' ELSE 'O' END)"


def _party_loose(x: str) -> str:
    return (f"(CASE WHEN substr({x}, 1, 1) IN ('D', 'd', ',') THEN 'D' "
            f"WHEN substr({x}, 1, 1) IN ('R', 'r') THEN 'R' ELSE 'O' END)")


def _strict_sum(v: str) -> str:
    return f"CAST(CASE WHEN count({v}) = count(*) THEN sum({v}) END AS BIGINT)"


def _number_text(x: str) -> str:
    found = f"regexp_extract(replace({x}, '−', '-'), '-?(?:\\d[\\d,]*(?:\\.\\d+)?|\\.\\d+)')"
    return f"replace(nullif({found}, ''), ',', '')"


def _parse_count(x: str) -> str:
    n = _number_text(x)
    return (f"TRY_CAST(regexp_extract({n}, '^-?') || "
            f"coalesce(nullif(regexp_extract({n}, '^-?([0-9]*)', 1), ''), '0') AS BIGINT)")


def _reorder_name(x: str) -> str:
    swapped = f"(string_split({x}, ',')[-1] || ' ' || string_split({x}, ',')[1])"
    return f"regexp_replace({swapped}, 'JR', '')"


def _key(prefix: str, district: str) -> str:
    return f"(coalesce({prefix}, 'NA') || '-' || coalesce({district}, 'NA'))"


def _ratio(a: str, b: str) -> str:
    """Exact half-to-even rounding of a/b to two places, as a double."""
    na = f"(CASE WHEN {b} < 0 THEN -({a}) ELSE {a} END) * 100"
    nb = f"abs({b})"
    r = f"((({na}) % {nb} + {nb}) % {nb})"
    q = f"((({na}) - {r}) // {nb})"
    bump = f"(CASE WHEN 2 * {r} > {nb} OR (2 * {r} = {nb} AND {q} % 2 <> 0) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {b} <> 0 THEN CAST({q} + {bump} AS DOUBLE) / 100 END)"


def _county_state(feed: str, column: str) -> str:
    return f"""(SELECT state FROM (
        SELECT h.state, count(*) AS n
        FROM (SELECT DISTINCT state, upper(county_name) AS county FROM house_precincts) h
        JOIN (SELECT DISTINCT upper({column}) AS county FROM {feed}) f ON f.county = h.county
        GROUP BY h.state) ORDER BY n DESC, state LIMIT 1)"""


FEED_STATES_CTE = f"""feed_states AS (
  SELECT {_county_state('county_returns', 'reporting_county_name')} AS county_state,
         (SELECT min(s.state) FROM state_codes s
           WHERE s.state_abbrev IN (SELECT state FROM positional_returns)) AS positional_state,
         {_county_state('formatted_returns', 'county_name')} AS formatted_state
)"""

COUNTY_FEED_CTE = f"""county_feed AS (
  SELECT (SELECT county_state FROM feed_states) AS state, jurisdiction_name AS district,
         name_on_ballot AS candidate, {_party_strict('political_party')} AS party,
         CAST(coalesce(sum(total_votes), 0) AS BIGINT) AS candidate_votes
  FROM county_returns WHERE office_category = 'US Representative'
  GROUP BY jurisdiction_name, name_on_ballot, {_party_strict('political_party')}
)"""


def _positional_feed_cte(extra_filter: str = "") -> str:
    return f"""positional_feed AS (
  SELECT (SELECT positional_state FROM feed_states) AS state, CAST(district AS VARCHAR) AS district,
         candidate, {_party_strict('party_abbrev')} AS party, {_strict_sum('vote_subtotal')} AS candidate_votes
  FROM positional_returns WHERE regexp_matches(office_name, 'U.S. Representative') {extra_filter}
  GROUP BY CAST(district AS VARCHAR), candidate, {_party_strict('party_abbrev')}
)"""


POSITIONAL_FEED_CTE = _positional_feed_cte()

FORMATTED_FEED_CTE = f"""formatted_rows AS (
  SELECT nullif(regexp_extract(district_name, '^[0-9]{{1,2}}'), '') AS district,
         {_reorder_name('candidate_name')} AS candidate,
         {_party_strict('party_name')} AS party, {_parse_count('votes')} AS votes
  FROM formatted_returns WHERE office_name = 'Representative in Congress'
),
formatted_feed AS (
  SELECT (SELECT formatted_state FROM feed_states) AS state, district, candidate, party,
         {_strict_sum('votes')} AS candidate_votes
  FROM formatted_rows GROUP BY district, candidate, party
)"""

CANDIDATE_FEED_CTE = f"""candidate_feed AS (
  SELECT state, CAST(district AS VARCHAR) AS district, candidate, {_party_strict('party')} AS party,
         votes AS candidate_votes
  FROM candidate_returns WHERE votes IS NOT NULL
)"""

COMBINED_CTE = f"""{FEED_STATES_CTE},
{COUNTY_FEED_CTE},
{POSITIONAL_FEED_CTE},
{FORMATTED_FEED_CTE},
{CANDIDATE_FEED_CTE},
combined AS (
  SELECT CAST({LATER_YEAR} AS INTEGER) AS year, state, district, candidate, party, candidate_votes FROM (
    SELECT * FROM county_feed UNION ALL SELECT * FROM positional_feed
    UNION ALL SELECT * FROM formatted_feed UNION ALL SELECT * FROM candidate_feed)
)"""


def _leaders_cte(name: str, year_filter: str) -> str:
    return f"""{name}_totals AS (
  SELECT year, state, district, candidate_normalized AS candidate, {_party_loose('party')} AS party,
         {_strict_sum('votes')} AS candidate_votes
  FROM house_precincts WHERE office = 'US House' {year_filter}
  GROUP BY year, state, district, candidate_normalized, {_party_loose('party')}
),
{name} AS (
  SELECT year, state, district, candidate, party, candidate_votes FROM (
    SELECT *, max(candidate_votes) OVER w AS top, count(candidate_votes) OVER w AS filled,
           count(*) OVER w AS n
    FROM {name}_totals WINDOW w AS (PARTITION BY year, state, district, party))
  WHERE filled = n AND candidate_votes = top
)"""


LEADERS_CTE = _leaders_cte("leaders", f"AND year = {EARLIER_YEAR}")

PANEL_CTE = f"""{COMBINED_CTE},
{LEADERS_CTE},
panel AS (
  SELECT p.year, p.state, p.district, p.candidate, p.party, p.candidate_votes, s.state_abbrev,
         {_key('s.state_abbrev', 'p.district')} AS state_district
  FROM (SELECT * FROM leaders UNION ALL SELECT * FROM combined) p
  JOIN state_codes s ON s.state = p.state
)"""


def _pair_ratio(keys: str, source: str, first: int, second: int) -> str:
    return f"""SELECT {keys}, {_ratio('later', 'earlier')} AS vote_ratio FROM (
    SELECT {keys}, count(*) AS years,
           max(total) FILTER (WHERE year = {first}) AS earlier,
           max(total) FILTER (WHERE year = {second}) AS later
    FROM (SELECT {keys}, year, {_strict_sum('candidate_votes')} AS total FROM {source}
          GROUP BY {keys}, year)
    GROUP BY {keys}) WHERE years = 2"""


STATE_RATIO_CTE = f"""{PANEL_CTE},
state_ratios_all AS ({_pair_ratio('state, party', 'panel', EARLIER_YEAR, LATER_YEAR)}),
state_ratios AS (
  SELECT state, party, vote_ratio, CAST(round(vote_ratio * 100) AS BIGINT) || '%' AS label
  FROM state_ratios_all WHERE party <> 'O'
)"""

DISTRICT_RATIO_CTE = f"""{PANEL_CTE},
district_ratios AS ({_pair_ratio('state, district, state_district, party', 'panel', EARLIER_YEAR, LATER_YEAR)})"""

CONTESTED_CTE = f"""{DISTRICT_RATIO_CTE},
contested AS (
  SELECT state, district, state_district, party, vote_ratio,
         TRY_CAST(district AS INTEGER) AS district_number,
         CAST(round(vote_ratio * 100) AS BIGINT) || '%' AS label
  FROM (SELECT *, count(*) OVER w AS n,
               sum(CASE WHEN party = 'D' THEN 1 ELSE 0 END) OVER w AS nd,
               sum(CASE WHEN party = 'R' THEN 1 ELSE 0 END) OVER w AS nr
        FROM district_ratios WHERE party <> 'O' WINDOW w AS (PARTITION BY state_district))
  WHERE n = 2 AND nd = 1 AND nr = 1
)"""

CROSSWALK_CTE = """crosswalk AS (
  SELECT DISTINCT state_postal, district, county_name FROM house_precincts WHERE office = 'US House'
)"""

PRESIDENTIAL_BY_DISTRICT_CTE = f"""{CROSSWALK_CTE},
chosen_candidate AS (
  SELECT candidate_normalized AS candidate FROM presidential_precincts
  WHERE year = {EARLIER_YEAR} AND office = 'US President' AND party = 'republican'
  GROUP BY candidate_normalized ORDER BY count(*) DESC, candidate_normalized LIMIT 1
),
presidential_districts AS (
  SELECT {_key('p.state_postal', 'c.district')} AS state_district,
         {_strict_sum('p.votes')} AS presidential_votes
  FROM presidential_precincts p
  LEFT JOIN crosswalk c ON c.state_postal IS NOT DISTINCT FROM p.state_postal
                       AND c.county_name IS NOT DISTINCT FROM p.county_name
  WHERE p.candidate_normalized = (SELECT candidate FROM chosen_candidate)
    AND p.year = {EARLIER_YEAR} AND p.office = 'US President'
  GROUP BY 1
)"""

TICKET_GAP_CTE = f"""{PRESIDENTIAL_BY_DISTRICT_CTE},
{LEADERS_CTE},
ticket_gaps AS (
  SELECT k.state_district,
         CASE WHEN d.presidential_votes <> 0
              THEN CAST(k.candidate_votes - d.presidential_votes AS DOUBLE) / d.presidential_votes END AS gap
  FROM (SELECT l.*, {_key('s.state_abbrev', 'l.district')} AS state_district
        FROM leaders l JOIN state_codes s ON s.state = l.state WHERE l.party = 'R') k
  JOIN presidential_districts d ON d.state_district = k.state_district
)"""


# Later-year feeds
CONFORM_COUNTY_FEED = f"WITH {FEED_STATES_CTE},\n{COUNTY_FEED_CTE}\nSELECT * FROM county_feed"
CONFORM_POSITIONAL_FEED = f"WITH {FEED_STATES_CTE},\n{POSITIONAL_FEED_CTE}\nSELECT * FROM positional_feed"
CONFORM_FORMATTED_FEED = f"WITH {FEED_STATES_CTE},\n{FORMATTED_FEED_CTE}\nSELECT * FROM formatted_feed"
CONFORM_CANDIDATE_FEED = f"WITH {CANDIDATE_FEED_CTE}\nSELECT * FROM candidate_feed"
COMBINED_LATER_YEAR_FEEDS = f"WITH {COMBINED_CTE}\nSELECT * FROM combined"
POSITIONAL_TOTALS_AS_OF = (
    f"WITH {FEED_STATES_CTE},\n"
    f"{_positional_feed_cte(f'AND reported_at <= TIMESTAMP {chr(39)}{REPORTING_CUTOFF}{chr(39)}')}\n"
    "SELECT * FROM positional_feed")

# Leaders and panel
LEADING_CANDIDATES = f"WITH {LEADERS_CTE}\nSELECT * FROM leaders"
LEADERS_ALL_YEARS = f"WITH {_leaders_cte('leaders', '')}\nSELECT * FROM leaders"
TWO_PERIOD_PANEL = f"WITH {PANEL_CTE}\nSELECT * FROM panel"

# Ratios
STATE_PARTY_YEAR_TOTALS = (f"WITH {PANEL_CTE}\nSELECT state, party, year, {_strict_sum('candidate_votes')} "
                           "AS party_votes FROM panel GROUP BY state, party, year")
STATE_VOTE_RATIO = f"WITH {STATE_RATIO_CTE}\nSELECT * FROM state_ratios"
DISTRICT_VOTE_RATIO = f"WITH {DISTRICT_RATIO_CTE}\nSELECT * FROM district_ratios"
CONTESTED_DISTRICTS = f"WITH {CONTESTED_CTE}\nSELECT * FROM contested"
DISTRICT_ORDERING = f"""WITH {CONTESTED_CTE}
SELECT state, district, district_number,
       CAST(dense_rank() OVER (PARTITION BY state ORDER BY district_number ASC NULLS LAST) AS INTEGER)
         AS district_rank
FROM (SELECT DISTINCT state, district, district_number FROM contested)"""
NESTED_DISTRICT_RATIOS = f"""WITH {CONTESTED_CTE}
SELECT state, list(struct_pack(district_number := district_number, district := district, party := party,
                               vote_ratio := vote_ratio, label := label)
                   ORDER BY district_number ASC NULLS LAST, district, party) AS districts
FROM contested GROUP BY state"""
STATES_AT_OR_ABOVE_PARITY = f"""WITH {STATE_RATIO_CTE}
SELECT CAST(count(*) FILTER (WHERE vote_ratio >= 1.0) AS BIGINT) AS states_at_parity,
       CAST(count(vote_ratio) AS BIGINT) AS states_with_ratio
FROM state_ratios WHERE party = 'D'"""
EARLIER_PERIOD_STATE_RATIOS = f"""WITH {_leaders_cte('leaders', 'AND year IN (2014, 2016)')},
keyed AS (SELECT l.* FROM leaders l JOIN state_codes s ON s.state = l.state),
ratios AS ({_pair_ratio('state, party', 'keyed', 2014, 2016)})
SELECT state, party, vote_ratio, CAST(round(vote_ratio * 100) AS BIGINT) || '%' AS label
FROM ratios WHERE party <> 'O'"""
CONSECUTIVE_PERIOD_DISTRICT_RATIOS = f"""WITH {_leaders_cte('leaders', '')},
years AS (SELECT year, lead(year) OVER (ORDER BY year) AS to_year
          FROM (SELECT DISTINCT year FROM house_precincts WHERE office = 'US House')),
totals AS (SELECT state, district, party, year, {_strict_sum('candidate_votes')} AS total
           FROM leaders GROUP BY state, district, party, year)
SELECT y.year AS from_year, y.to_year, a.state, a.district,
       {_key('s.state_abbrev', 'a.district')} AS state_district, a.party,
       {_ratio('b.total', 'a.total')} AS vote_ratio
FROM years y
JOIN totals a ON a.year = y.year
JOIN totals b ON b.year = y.to_year AND b.state = a.state AND b.party = a.party
             AND b.district IS NOT DISTINCT FROM a.district
JOIN state_codes s ON s.state = a.state"""

TWO_PARTY_SWING = f"""WITH {PANEL_CTE},
t AS (SELECT state, district, state_district, party, year, {_strict_sum('candidate_votes')} AS total
      FROM panel WHERE party IN ('D', 'R') GROUP BY state, district, state_district, party, year),
w AS (SELECT state, district, state_district, count(*) AS cells,
             max(total) FILTER (WHERE party = 'D' AND year = {EARLIER_YEAR}) AS d0,
             max(total) FILTER (WHERE party = 'R' AND year = {EARLIER_YEAR}) AS r0,
             max(total) FILTER (WHERE party = 'D' AND year = {LATER_YEAR}) AS d1,
             max(total) FILTER (WHERE party = 'R' AND year = {LATER_YEAR}) AS r1
      FROM t WHERE year IN ({EARLIER_YEAR}, {LATER_YEAR}) GROUP BY state, district, state_district)
SELECT state, district, state_district,
       CASE WHEN d0 + r0 <> 0 THEN CAST(d0 AS DOUBLE) / (d0 + r0) END AS earlier_d_share,
       CASE WHEN d1 + r1 <> 0 THEN CAST(d1 AS DOUBLE) / (d1 + r1) END AS later_d_share,
       (CASE WHEN d1 + r1 <> 0 THEN CAST(d1 AS DOUBLE) / (d1 + r1) END)
         - (CASE WHEN d0 + r0 <> 0 THEN CAST(d0 AS DOUBLE) / (d0 + r0) END) AS swing
FROM w WHERE cells = 4"""
STATE_TOTAL_VOTE_RATIO = f"""WITH {PANEL_CTE},
t AS (SELECT state, year, {_strict_sum('candidate_votes')} AS total FROM panel GROUP BY state, year),
w AS (SELECT state, count(*) AS years, max(total) FILTER (WHERE year = {EARLIER_YEAR}) AS earlier_votes,
             max(total) FILTER (WHERE year = {LATER_YEAR}) AS later_votes FROM t GROUP BY state)
SELECT state, earlier_votes, later_votes, {_ratio('later_votes', 'earlier_votes')} AS vote_ratio,
       CAST(round({_ratio('later_votes', 'earlier_votes')} * 100) AS BIGINT) || '%' AS label
FROM w WHERE years = 2"""


def _year_total(alias: str, year: int) -> str:
    """Strict total of one year's rows of ``alias`` (NULL when any is NULL)."""
    hit = f"{alias}.year = {year}"
    return (f"CASE WHEN count({alias}.year) FILTER (WHERE {hit}) = count({alias}.candidate_votes) "
            f"FILTER (WHERE {hit}) THEN sum({alias}.candidate_votes) FILTER (WHERE {hit}) END")


# Brute force: each district's remainder is summed from the other rows of
# its state and party directly.
STATE_RATIO_WITHOUT_EACH_DISTRICT = f"""WITH {PANEL_CTE},
p AS (SELECT * FROM panel WHERE year IN ({EARLIER_YEAR}, {LATER_YEAR}) AND party <> 'O'),
cells AS (SELECT DISTINCT state, party, state_district, district FROM p),
whole AS (
  SELECT q.state, q.party,
         count(q.year) FILTER (WHERE q.year = {EARLIER_YEAR}) AS ne,
         count(q.year) FILTER (WHERE q.year = {LATER_YEAR}) AS nl,
         {_year_total('q', EARLIER_YEAR)} AS te, {_year_total('q', LATER_YEAR)} AS tl
  FROM p q GROUP BY q.state, q.party),
rest AS (
  SELECT c.state, c.party, c.state_district, c.district,
         count(q.year) FILTER (WHERE q.year = {EARLIER_YEAR}) AS ne,
         count(q.year) FILTER (WHERE q.year = {LATER_YEAR}) AS nl,
         {_year_total('q', EARLIER_YEAR)} AS te, {_year_total('q', LATER_YEAR)} AS tl
  FROM cells c LEFT JOIN p q
    ON q.state = c.state AND q.party = c.party
   AND NOT (q.state_district = c.state_district AND q.district IS NOT DISTINCT FROM c.district)
  GROUP BY c.state, c.party, c.state_district, c.district),
both_ratios AS (
  SELECT r.state, r.party, r.state_district, r.district,
         {_ratio('w.tl', 'w.te')} AS vote_ratio,
         CASE WHEN r.ne > 0 AND r.nl > 0 THEN {_ratio('r.tl', 'r.te')} END AS ratio_without
  FROM rest r JOIN whole w ON w.state = r.state AND w.party = r.party
  WHERE w.ne > 0 AND w.nl > 0)
SELECT *, CAST(round(vote_ratio * 100) - round(ratio_without * 100) AS DOUBLE) / 100 AS shift
FROM both_ratios"""

DISTRICT_RATIO_LEADERS_BOTH_YEARS = f"""WITH {COMBINED_CTE},
{LEADERS_CTE},
later_totals AS (
  SELECT year, state, district, candidate, party, {_strict_sum('candidate_votes')} AS candidate_votes
  FROM combined GROUP BY year, state, district, candidate, party),
later_leaders AS (
  SELECT year, state, district, candidate, party, candidate_votes FROM (
    SELECT *, max(candidate_votes) OVER w AS top, count(candidate_votes) OVER w AS filled,
           count(*) OVER w AS n
    FROM later_totals WINDOW w AS (PARTITION BY year, state, district, party))
  WHERE filled = n AND candidate_votes = top),
panel AS (
  SELECT p.year, p.state, p.district, p.candidate, p.party, p.candidate_votes, s.state_abbrev,
         {_key('s.state_abbrev', 'p.district')} AS state_district
  FROM (SELECT * FROM leaders UNION ALL SELECT * FROM later_leaders) p
  JOIN state_codes s ON s.state = p.state)
{_pair_ratio('state, district, state_district, party', 'panel', EARLIER_YEAR, LATER_YEAR)}"""

CONTEST_COVERAGE_REPORT = f"""WITH {PANEL_CTE},
cells AS (SELECT DISTINCT state, district, state_district, party, year FROM panel
          WHERE year IN ({EARLIER_YEAR}, {LATER_YEAR})),
flags AS (
  SELECT state, district, state_district,
         bool_or(party = 'D' AND year = {EARLIER_YEAR}) AS d_earlier,
         bool_or(party = 'D' AND year = {LATER_YEAR}) AS d_later,
         bool_or(party = 'R' AND year = {EARLIER_YEAR}) AS r_earlier,
         bool_or(party = 'R' AND year = {LATER_YEAR}) AS r_later
  FROM cells GROUP BY state, district, state_district)
SELECT *, d_earlier AND d_later AND r_earlier AND r_later AS contested,
       list_filter([CASE WHEN NOT d_earlier THEN 'D {EARLIER_YEAR}' END, CASE WHEN NOT d_later THEN 'D {LATER_YEAR}' END,
                    CASE WHEN NOT r_earlier THEN 'R {EARLIER_YEAR}' END, CASE WHEN NOT r_later THEN 'R {LATER_YEAR}' END],
                   lambda x: x IS NOT NULL) AS missing
FROM flags"""

# Crosswalk and ticket gap
COUNTY_CROSSWALK = f"WITH {CROSSWALK_CTE}\nSELECT * FROM crosswalk"
COUNTY_STRADDLE_REPORT = f"""WITH {CROSSWALK_CTE}
SELECT state_postal, county_name, CAST(count(*) AS BIGINT) AS districts,
       list_sort(list(district) FILTER (WHERE district IS NOT NULL)) AS district_list
FROM crosswalk GROUP BY state_postal, county_name HAVING count(*) >= 2"""
PRESIDENTIAL_COUNTY_TOTALS = f"""SELECT year, state_postal, county_name, candidate_normalized,
       {_strict_sum('votes')} AS county_votes
FROM presidential_precincts WHERE office = 'US President'
GROUP BY year, state_postal, county_name, candidate_normalized"""
PRESIDENTIAL_BY_DISTRICT = f"WITH {PRESIDENTIAL_BY_DISTRICT_CTE}\nSELECT * FROM presidential_districts"
TICKET_GAP = f"WITH {TICKET_GAP_CTE}\nSELECT * FROM ticket_gaps"

# Audits
PARTY_LABEL_CODES = f"""SELECT party AS label, CAST(count(*) AS BIGINT) AS rows,
       {_party_strict('party')} AS code_strict, {_party_loose('party')} AS code_loose
FROM house_precincts GROUP BY party"""
CANDIDATE_NAME_REORDER = f"""SELECT candidate_name, {_reorder_name('candidate_name')} AS candidate
FROM (SELECT DISTINCT candidate_name FROM formatted_returns WHERE office_name = 'Representative in Congress')"""
QUARANTINE_UNPARSED_VOTES = f"""SELECT *, votes_parsed IS NULL AS quarantined FROM (
  SELECT county_name, office_name, district_name, candidate_name, party_name, votes,
         {_parse_count('votes')} AS votes_parsed
  FROM formatted_returns WHERE office_name = 'Representative in Congress')"""
LATE_PRECINCT_REPORTS = f"""SELECT district, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(sum(vote_subtotal) AS BIGINT) AS late_votes, max(reported_at) AS last_reported_at
FROM positional_returns
WHERE regexp_matches(office_name, 'U.S. Representative') AND reported_at > TIMESTAMP '{REPORTING_CUTOFF}'
GROUP BY district"""
STATE_POSTAL_MISMATCH = """SELECT state, state_postal, CAST(count(*) AS BIGINT) AS rows
FROM house_precincts h
WHERE NOT EXISTS (SELECT 1 FROM state_codes s WHERE s.state = h.state AND s.state_abbrev = h.state_postal)
GROUP BY state, state_postal"""
UNMATCHED_PANEL_STATES = f"""WITH {COMBINED_CTE}
SELECT state, CAST(count(*) AS BIGINT) AS rows, CAST(coalesce(sum(candidate_votes), 0) AS BIGINT) AS votes
FROM combined c WHERE NOT EXISTS (SELECT 1 FROM state_codes s WHERE s.state = c.state)
GROUP BY state"""
DISTRICT_KEY_AUDIT = """SELECT state, year, office, district, CAST(count(*) AS BIGINT) AS rows
FROM house_precincts
WHERE district IS NULL OR NOT regexp_full_match(district, '[1-9][0-9]*')
GROUP BY state, year, office, district"""
PRECINCT_DUPLICATE_REPORT = """WITH all_rows AS (
  SELECT state, year, count(*) AS rows FROM house_precincts GROUP BY state, year),
distinct_rows AS (
  SELECT state, year, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM house_precincts)
  GROUP BY state, year)
SELECT a.state, a.year, CAST(a.rows AS BIGINT) AS rows, CAST(d.distinct_rows AS BIGINT) AS distinct_rows,
       CAST(a.rows - d.distinct_rows AS BIGINT) AS extra_copies
FROM all_rows a JOIN distinct_rows d ON d.state = a.state AND d.year = a.year"""

# Contests
DISTRICT_LEAD_CHANGES = f"""WITH rows AS (
  SELECT district, reported_at AS moment, candidate, {_party_strict('party_abbrev')} AS party, vote_subtotal AS votes
  FROM positional_returns WHERE regexp_matches(office_name, 'U.S. Representative')
),
totals AS (
  SELECT m.district, m.moment, c.candidate, c.party,
         (SELECT coalesce(sum(r.votes), 0) FROM rows r WHERE r.district IS NOT DISTINCT FROM m.district
          AND r.candidate = c.candidate AND r.party = c.party AND r.moment <= m.moment) AS total
  FROM (SELECT DISTINCT district, moment FROM rows) m
  JOIN (SELECT DISTINCT district, candidate, party FROM rows) c ON c.district IS NOT DISTINCT FROM m.district
),
ranked AS (
  SELECT *, row_number() OVER w AS place, total - lead(total, 1, 0) OVER w AS margin
  FROM totals WINDOW w AS (PARTITION BY district, moment ORDER BY total DESC)
),
leads AS (
  SELECT *, lag(candidate || '|' || party) OVER (PARTITION BY district ORDER BY moment) AS before
  FROM ranked WHERE place = 1 AND total > 0 AND margin > 0
)
SELECT district, moment AS changed_at, candidate, party, CAST(total AS BIGINT) AS candidate_votes, CAST(margin AS BIGINT) AS margin
FROM leads WHERE before IS DISTINCT FROM candidate || '|' || party"""
PRECINCT_SPLIT_TICKETS = f"""WITH house AS (
  SELECT state_postal, county_name, precinct, coalesce(list_sort(list(DISTINCT district) FILTER (WHERE district IS NOT NULL)), []) AS districts,
         coalesce(sum(votes) FILTER (WHERE {_party_loose('party')} = 'D'), 0) AS d, coalesce(sum(votes) FILTER (WHERE {_party_loose('party')} = 'R'), 0) AS r,
         count(*) FILTER (WHERE {_party_loose('party')} = 'D') > 0 AND count(*) FILTER (WHERE {_party_loose('party')} = 'R') > 0 AS contested
  FROM house_precincts WHERE year = {EARLIER_YEAR} AND office = 'US House' GROUP BY ALL
),
president AS (
  SELECT state_postal, county_name, precinct, coalesce(sum(votes) FILTER (WHERE {_party_loose('party')} = 'D'), 0) AS d,
         coalesce(sum(votes) FILTER (WHERE {_party_loose('party')} = 'R'), 0) AS r
  FROM presidential_precincts WHERE year = {EARLIER_YEAR} AND office = 'US President' GROUP BY ALL
)
SELECT state_postal, county_name, precinct, districts, CAST(h.d AS BIGINT) AS house_d, CAST(h.r AS BIGINT) AS house_r,
       CAST(p.d AS BIGINT) AS president_d, CAST(p.r AS BIGINT) AS president_r,
       CASE WHEN contested THEN (h.d > h.r AND p.d < p.r) OR (h.d < h.r AND p.d > p.r) END AS split
FROM house h JOIN president p USING (state_postal, county_name, precinct)"""
OUTRAISED_WINNERS = f"""WITH rows AS (
  SELECT DISTINCT * FROM candidate_returns WHERE votes IS NOT NULL
),
ranked AS (
  SELECT *, {_party_strict('party')} AS code, max(votes) OVER (PARTITION BY state, district) AS top FROM rows
)
SELECT l.state, l.district, l.candidate AS loser, l.code AS loser_party, l.money_raised AS loser_money, l.votes AS loser_votes,
       w.candidate AS winner, w.code AS winner_party, w.money_raised AS winner_money, w.votes AS winner_votes
FROM ranked l JOIN ranked w ON w.state = l.state AND w.district = l.district
WHERE w.votes = w.top AND l.votes < l.top AND w.code || l.code IN ('DR', 'RD')
  AND l.money_raised > w.money_raised AND l.money_raised >= 2 * w.money_raised"""

ALLOCATE_PRESIDENTIAL_VOTES = f"""WITH house AS (
  SELECT state_postal, county_name, precinct, district, coalesce(sum(votes), 0) AS votes
  FROM house_precincts WHERE year = {EARLIER_YEAR} AND office = 'US House' AND district IS NOT NULL GROUP BY ALL
),
counties AS (SELECT state_postal, county_name, district, sum(votes) AS votes FROM house GROUP BY ALL),
cast_votes AS (
  SELECT row_number() OVER () AS id, *, coalesce(votes, 0) AS n,
         (state_postal, county_name, precinct) IN (SELECT (state_postal, county_name, precinct) FROM house) AS own
  FROM presidential_precincts WHERE year = {EARLIER_YEAR} AND office = 'US President'
),
placed AS (
  SELECT p.id, p.state_postal, p.candidate_normalized, p.n, h.district, h.votes
  FROM cast_votes p JOIN house h ON p.own AND h.state_postal = p.state_postal AND h.county_name = p.county_name AND h.precinct = p.precinct
  UNION ALL
  SELECT p.id, p.state_postal, p.candidate_normalized, p.n, c.district, c.votes
  FROM cast_votes p LEFT JOIN counties c ON c.state_postal = p.state_postal AND c.county_name = p.county_name WHERE p.own IS NOT TRUE
)
SELECT state_postal, district, candidate_normalized, sum(n * share) AS votes FROM (
  SELECT *, CASE WHEN district IS NULL THEN 1 WHEN sum(votes) OVER w = 0 THEN 1.0 / count(*) OVER w
            ELSE CAST(votes AS DOUBLE) / sum(votes) OVER w END AS share
  FROM placed WINDOW w AS (PARTITION BY id))
GROUP BY state_postal, district, candidate_normalized"""


def _skipping(sql: str) -> str:
    """The same feeds with missing counts skipped in every sum."""
    for votes in ("vote_subtotal", "votes"):
        sql = sql.replace(_strict_sum(votes), f"CAST(coalesce(sum({votes}), 0) AS BIGINT)")
    return sql


def _winner_cte(name: str, rows: str) -> str:
    return f"""{name} AS (
  SELECT state, district, CASE WHEN count(DISTINCT party) = 1 THEN min(party) END AS winner FROM (
    SELECT *, max(votes) OVER (PARTITION BY state, district) AS top FROM ({rows}) WHERE district IS NOT NULL)
  WHERE votes = top GROUP BY state, district
)"""


SEAT_FLIPS = f"""WITH later_rows AS ({_skipping(COMBINED_LATER_YEAR_FEEDS)}),
ratios AS ({DISTRICT_VOTE_RATIO}),
{_winner_cte('later', 'SELECT state, district, party, candidate_votes AS votes FROM later_rows')},
{_winner_cte('earlier', f"SELECT state, district, {_party_loose('party')} AS party, coalesce(sum(votes), 0) AS votes FROM house_precincts "
                        f"WHERE year = {EARLIER_YEAR} AND office = 'US House' GROUP BY 1, 2, 3, candidate_normalized")}
SELECT state, district, e.winner AS earlier_winner, l.winner AS later_winner, e.winner <> l.winner AS flipped,
       (SELECT max(vote_ratio) FROM ratios r WHERE r.state = e.state AND r.district = e.district AND r.party = 'D') AS d_ratio,
       (SELECT max(vote_ratio) FROM ratios r WHERE r.state = e.state AND r.district = e.district AND r.party = 'R') AS r_ratio
FROM earlier e JOIN later l USING (state, district)"""
STATE_RATIO_WITH_EXCLUSIONS = f"""WITH {PANEL_CTE},
uncontested AS (
  SELECT {_key('s.state_abbrev', 'h.district')} AS state_district FROM house_precincts h JOIN state_codes s ON s.state = h.state
  WHERE h.year = {EARLIER_YEAR} AND h.office = 'US House' GROUP BY 1
  HAVING count(*) FILTER (WHERE {_party_loose('h.party')} = 'D') = 0 OR count(*) FILTER (WHERE {_party_loose('h.party')} = 'R') = 0
),
remaining AS (SELECT * FROM panel WHERE state_district NOT IN (SELECT state_district FROM uncontested)),
ratios AS ({_pair_ratio('state, party', 'remaining', EARLIER_YEAR, LATER_YEAR)})
SELECT state, party, vote_ratio, CAST(round(vote_ratio * 100) AS BIGINT) || '%' AS label FROM ratios WHERE party <> 'O'"""


def _bare_name(name: str) -> str:
    letters = f"trim(regexp_replace(regexp_replace(strip_accents(lower({name})), '[^\\p{{L}}\\s]', '', 'g'), '\\s+', ' ', 'g'))"
    return f"regexp_replace({letters}, '(^| )[js]r$', '')"


RETURNING_CANDIDATES = f"""WITH combined AS ({COMBINED_LATER_YEAR_FEEDS}),
later AS (
  SELECT state, party, district, candidate, CAST(coalesce(sum(candidate_votes), 0) AS BIGINT) AS votes, string_split({_bare_name('candidate')}, ' ') AS words
  FROM combined WHERE party <> 'O' GROUP BY ALL
),
earlier AS (
  SELECT state, {_party_loose('party')} AS party, year, district, candidate_normalized, CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes,
         {_bare_name('candidate_normalized')} AS surname
  FROM house_precincts WHERE year < {LATER_YEAR} AND office = 'US House' GROUP BY ALL
),
pairs AS (
  SELECT l.*, e.year, e.district AS earlier_district, e.candidate_normalized, e.votes AS earlier_votes, surname,
         array_to_string(l.words[-len(string_split(surname, ' ')):], ' ') AS ending
  FROM later l JOIN earlier e USING (state, party) WHERE surname <> '' AND len(l.words) >= len(string_split(surname, ' '))
)
SELECT state, party, district AS later_district, candidate AS later_candidate, votes AS later_votes, year AS earlier_year, earlier_district,
       candidate_normalized AS earlier_candidate, earlier_votes, ending = surname AS exact
FROM pairs WHERE ending <> '' AND (ending = surname OR length(replace(surname, ' ', '')) >= 5 AND levenshtein(ending, surname) = 1)"""

ELECTORAL_PATH = f"""WITH combined AS ({COMBINED_LATER_YEAR_FEEDS}),
districts AS (SELECT state, district FROM combined UNION SELECT state, CAST(district AS VARCHAR) FROM candidate_returns),
votes AS (
  SELECT state, CAST(coalesce(sum(candidate_votes) FILTER (WHERE party = 'D'), 0) AS BIGINT) AS d_votes,
         CAST(coalesce(sum(candidate_votes) FILTER (WHERE party = 'R'), 0) AS BIGINT) AS r_votes
  FROM combined GROUP BY state
),
states AS (
  SELECT *, CASE WHEN d_votes + r_votes <> 0 THEN (d_votes - r_votes) / CAST(d_votes + r_votes AS DOUBLE) END AS margin,
         (SELECT 2 + count(district) FROM districts d WHERE d.state = v.state) AS electors FROM votes v
),
paths AS (SELECT *, (SELECT sum(electors) FROM states o WHERE o.margin >= s.margin) AS path,
                 (SELECT coalesce(sum(electors), 0) FROM states o WHERE o.margin > s.margin) AS above FROM states s)
SELECT state, d_votes, r_votes, margin, CASE WHEN d_votes > r_votes THEN 'D' WHEN d_votes < r_votes THEN 'R' END AS winner, electors,
       CAST(path AS BIGINT) AS d_path, coalesce(path > half AND above <= half, false) AS tipping
FROM paths, (SELECT sum(electors) / 2.0 AS half FROM states)"""

# Query name -> reference SQL.  Batch and streaming jobs return the rows of
# the query they store, so they share its SQL.
QUERIES: dict[str, str] = {
    "district_lead_changes": DISTRICT_LEAD_CHANGES,
    "precinct_split_tickets": PRECINCT_SPLIT_TICKETS,
    "outraised_winners": OUTRAISED_WINNERS,
    "seat_flips": SEAT_FLIPS,
    "returning_candidates": RETURNING_CANDIDATES,
    "electoral_path": ELECTORAL_PATH,
    "allocate_presidential_votes": ALLOCATE_PRESIDENTIAL_VOTES,
    "state_ratio_with_exclusions": STATE_RATIO_WITH_EXCLUSIONS,
    "conform_county_feed": CONFORM_COUNTY_FEED,
    "conform_positional_feed": CONFORM_POSITIONAL_FEED,
    "conform_formatted_feed": CONFORM_FORMATTED_FEED,
    "conform_candidate_feed": CONFORM_CANDIDATE_FEED,
    "combine_later_year_feeds": COMBINED_LATER_YEAR_FEEDS,
    "load_later_year_results": COMBINED_LATER_YEAR_FEEDS,
    "rerun_later_year_load": COMBINED_LATER_YEAR_FEEDS,
    "positional_totals_as_of": POSITIONAL_TOTALS_AS_OF,
    "stream_positional_totals": CONFORM_POSITIONAL_FEED,
    "leading_candidates": LEADING_CANDIDATES,
    "build_earlier_year_leaders": LEADING_CANDIDATES,
    "leaders_all_years": LEADERS_ALL_YEARS,
    "two_period_panel": TWO_PERIOD_PANEL,
    "state_party_year_totals": STATE_PARTY_YEAR_TOTALS,
    "state_vote_ratio": STATE_VOTE_RATIO,
    "publish_state_ratios": STATE_VOTE_RATIO,
    "district_vote_ratio": DISTRICT_VOTE_RATIO,
    "contested_districts": CONTESTED_DISTRICTS,
    "two_party_swing": TWO_PARTY_SWING,
    "state_total_vote_ratio": STATE_TOTAL_VOTE_RATIO,
    "state_ratio_without_each_district": STATE_RATIO_WITHOUT_EACH_DISTRICT,
    "district_ratio_leaders_both_years": DISTRICT_RATIO_LEADERS_BOTH_YEARS,
    "contest_coverage_report": CONTEST_COVERAGE_REPORT,
    "publish_district_ratios": CONTESTED_DISTRICTS,
    "district_ordering": DISTRICT_ORDERING,
    "nested_district_ratios": NESTED_DISTRICT_RATIOS,
    "states_at_or_above_parity": STATES_AT_OR_ABOVE_PARITY,
    "earlier_period_state_ratios": EARLIER_PERIOD_STATE_RATIOS,
    "consecutive_period_district_ratios": CONSECUTIVE_PERIOD_DISTRICT_RATIOS,
    "county_crosswalk": COUNTY_CROSSWALK,
    "county_straddle_report": COUNTY_STRADDLE_REPORT,
    "presidential_county_totals": PRESIDENTIAL_COUNTY_TOTALS,
    "presidential_by_district": PRESIDENTIAL_BY_DISTRICT,
    "ticket_gap": TICKET_GAP,
    "party_label_codes": PARTY_LABEL_CODES,
    "candidate_name_reorder": CANDIDATE_NAME_REORDER,
    "quarantine_unparsed_votes": QUARANTINE_UNPARSED_VOTES,
    "late_precinct_reports": LATE_PRECINCT_REPORTS,
    "state_postal_mismatch": STATE_POSTAL_MISMATCH,
    "unmatched_panel_states": UNMATCHED_PANEL_STATES,
    "district_key_audit": DISTRICT_KEY_AUDIT,
    "precinct_duplicate_report": PRECINCT_DUPLICATE_REPORT,
}
