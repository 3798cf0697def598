"""Declared schemas of the input tables.

Inputs are always read with these schemas; ``sources.tables`` rejects a file
whose own columns differ, so a changed upstream layout fails loudly instead of
silently producing NULL columns.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STATE_CODES = _schema(("state", StringType()), ("state_abbrev", StringType()))

HOUSE_PRECINCTS = _schema(
    ("year", IntegerType()),
    ("office", StringType()),
    ("state", StringType()),
    ("state_postal", StringType()),
    ("district", StringType()),
    ("county_name", StringType()),
    ("precinct", StringType()),
    ("candidate_normalized", StringType()),
    ("party", StringType()),
    ("votes", LongType()),
)

PRESIDENTIAL_PRECINCTS = _schema(
    ("year", IntegerType()),
    ("office", StringType()),
    ("state_postal", StringType()),
    ("county_name", StringType()),
    ("precinct", StringType()),
    ("candidate_normalized", StringType()),
    ("party", StringType()),
    ("votes", LongType()),
)

COUNTY_RETURNS = _schema(
    ("office_category", StringType()),
    ("jurisdiction_name", StringType()),
    ("reporting_county_name", StringType()),
    ("name_on_ballot", StringType()),
    ("political_party", StringType()),
    ("total_votes", LongType()),
)

# The sixteen fields of the headerless semicolon results file, in file order.
POSITIONAL_FIELDS = _schema(
    ("state", StringType()),
    ("county", StringType()),
    ("precinct", StringType()),
    ("office", StringType()),
    ("office_name", StringType()),
    ("district", IntegerType()),
    ("candidate_order", StringType()),
    ("candidate", StringType()),
    ("suffix", StringType()),
    ("incumbent", StringType()),
    ("party_abbrev", StringType()),
    ("precincts_reporting", IntegerType()),
    ("precincts_total", IntegerType()),
    ("vote_subtotal", LongType()),
    ("vote_percent", DoubleType()),
    ("office_votes", LongType()),
)

POSITIONAL_RETURNS = StructType(
    POSITIONAL_FIELDS.fields + [StructField("reported_at", TimestampNTZType(), True)]
)

FORMATTED_RETURNS = _schema(
    ("county_name", StringType()),
    ("office_name", StringType()),
    ("district_name", StringType()),
    ("candidate_name", StringType()),
    ("party_name", StringType()),
    ("votes", StringType()),
)

CANDIDATE_RETURNS = _schema(
    ("year", IntegerType()),
    ("state", StringType()),
    ("district", IntegerType()),
    ("candidate", StringType()),
    ("candidate_normalized", StringType()),
    ("party", StringType()),
    ("votes", LongType()),
    ("money_raised", LongType()),
)

SCORE_PAGES = _schema(
    ("page_id", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("html", StringType()),
)

TABLES: dict[str, StructType] = {
    "state_codes": STATE_CODES,
    "house_precincts": HOUSE_PRECINCTS,
    "presidential_precincts": PRESIDENTIAL_PRECINCTS,
    "county_returns": COUNTY_RETURNS,
    "positional_returns": POSITIONAL_RETURNS,
    "formatted_returns": FORMATTED_RETURNS,
    "candidate_returns": CANDIDATE_RETURNS,
    "score_pages": SCORE_PAGES,
}

# Output schemas shared by several analyses.
CANDIDATE_TOTALS = _schema(
    ("state", StringType()),
    ("district", StringType()),
    ("candidate", StringType()),
    ("party", StringType()),
    ("candidate_votes", LongType()),
)

YEAR_CANDIDATE_TOTALS = StructType(
    [StructField("year", IntegerType(), True)] + CANDIDATE_TOTALS.fields
)

TABLE_ROWS = _schema(
    ("page_id", LongType()),
    ("table_index", IntegerType()),
    ("row_index", IntegerType()),
    ("data_row_index", IntegerType()),
    ("cells", ArrayType(StringType(), True)),
)
