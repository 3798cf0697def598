"""Column expressions on small hand-built rows.

All states, candidates, counts and files here are made up for the tests.
"""

from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from votedelta.functions.party import LOOSE_RULES, STRICT_RULES, party_code
from votedelta.functions.ratio import percent_label, ratio_from_hundredths, ratio_hundredths
from votedelta.functions.stats import t_quantile, t_two_sided_p
from votedelta.functions.text import (
    district_key,
    first_last_name,
    leading_digits,
    parse_count,
    parse_number,
)


def _column(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr("v")).collect()]


def test_party_codes_strict_and_loose(spark):
    labels = ["DFL", "Republician", "Reform", "democrat", ",x", None, "", "republican party"]
    assert _column(spark, labels, "string", lambda c: party_code(c, STRICT_RULES)) == \
        ["D", "R", "R", "O", "O", "O", "O", "O"]
    assert _column(spark, labels, "string", lambda c: party_code(c, LOOSE_RULES)) == \
        ["D", "R", "R", "D", "D", "O", "O", "R"]


def test_ratio_rounds_half_even_exactly(spark):
    pairs = [(1, 8), (3, 8), (23, 40), (49, 40), (29, 100), (5, 0), (None, 3), (3, None), (1, -8)]
    df = spark.createDataFrame(pairs, "a long, b long")
    cents = ratio_hundredths("a", "b")
    rows = df.select(ratio_from_hundredths(cents).alias("r"), percent_label(cents).alias("l")).collect()
    assert [r["r"] for r in rows] == [0.12, 0.38, 0.58, 1.22, 0.29, None, None, None, -0.12]
    assert rows[4]["l"] == "29%"
    assert rows[5]["l"] is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=40))
def test_ratio_matches_decimal_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(ratio_hundredths("a", "b")).collect()]
    want = [int((Decimal(a) * 100 / Decimal(b)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
            if b else None for a, b in pairs]
    assert got == want


def test_first_last_name_rewrites(spark):
    names = ["DOE, JANE Q", "ROE JR, RICK", "POE, JR, AL", "SOLO", "BAJRAMI, ANA", None]
    assert _column(spark, names, "string", first_last_name) == \
        [" JANE Q DOE", " RICK ROE ", " AL POE", "SOLO SOLO", " ANA BAAMI", None]


def test_parse_number_and_count(spark):
    texts = ["1,234", "96.7%", "$1,000.50", "+12.5", "−3.2", ".5", "12 of 30", "n/a", "", "—", None]
    assert _column(spark, texts, "string", parse_number) == \
        [1234.0, 96.7, 1000.5, 12.5, -3.2, 0.5, 12.0, None, None, None, None]
    counts = ["1,234", "12.9", "-7.5", "n/a", "", "99999999999999999999999", "0.9999999", "-.5", "−3"]
    assert _column(spark, counts, "string", parse_count) == [1234, 12, -7, None, None, None, 0, 0, -3]


def test_leading_digits_and_keys(spark):
    assert _column(spark, ["7th District", "123rd", "At Large", None], "string", leading_digits) == \
        ["7", "12", None, None]
    df = spark.createDataFrame([("AA", None), ("WI", "3")], "p string, d string")
    assert [r[0] for r in df.select(district_key("p", "d")).collect()] == ["AA-NA", "WI-3"]


@pytest.mark.parametrize("df_, q", [(1, 12.706205), (3, 3.182446), (10, 2.228139), (30, 2.042272)])
def test_t_quantile(spark, df_, q):
    got = spark.range(1).select(t_quantile(0.975, F.lit(df_))).first()[0]
    assert got == pytest.approx(q, abs=1e-6)


def test_t_two_sided_p(spark):
    got = spark.range(1).select(t_two_sided_p(F.lit(2.121320), F.lit(3))).first()[0]
    assert got == pytest.approx(0.124027, abs=1e-6)


def test_t_quantile_far_out(spark):
    got = spark.range(1).select(t_quantile(0.99995, F.lit(1))).first()[0]
    assert abs(got / 6366.1977 - 1) < 1e-6
