"""Text expressions used to conform feeds and build keys.

Each function takes a column name and returns a Column; the ``*_sql``
variants take SQL text so that expressions can be nested inside larger SQL
expressions (for example over an array element).
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from votedelta.functions.sql import ident, literal

# The first number in a text: an optional minus, then digits that may carry
# grouping commas and a decimal part, or a decimal part alone.
NUMBER_PATTERN = r"-?(?:\d[\d,]*(?:\.\d+)?|\.\d+)"

# U+2212 MINUS SIGN, read as an ASCII hyphen-minus before parsing.
UNICODE_MINUS = "−"


def number_text_sql(text: str) -> str:
    """SQL: the first number in ``text`` with grouping commas removed, or NULL."""
    normalised = f"translate({text}, {literal(UNICODE_MINUS)}, '-')"
    return f"regexp_replace(regexp_substr({normalised}, {literal(NUMBER_PATTERN)}), ',', '')"


def parse_number_sql(text: str) -> str:
    return f"try_cast({number_text_sql(text)} AS DOUBLE)"


def parse_count_sql(text: str) -> str:
    """SQL: the first number's whole part, cut from the text itself so that
    no rounding happens before the truncation ('0.9999999' -> 0, '-.5' -> 0)."""
    number = number_text_sql(text)
    sign = f"regexp_extract({number}, '^(-?)', 1)"
    digits = f"coalesce(nullif(regexp_extract({number}, '^-?([0-9]*)', 1), ''), '0')"
    return f"try_cast(concat({sign}, {digits}) AS BIGINT)"


def parse_number(column: str) -> Column:
    """First number in a text as a double: '1,234' -> 1234, '96.7%' -> 96.7,
    '+12.5' -> 12.5, '−3.2' -> -3.2, '.5' -> 0.5; NULL without digits."""
    return F.expr(parse_number_sql(ident(column)))


def parse_count(column: str) -> Column:
    """First number in a text as a whole count, fractions truncated toward
    zero; NULL without digits or beyond the BIGINT range."""
    return F.expr(parse_count_sql(ident(column)))


def leading_digits(column: str, max_digits: int = 2) -> Column:
    """The one or two digits at the start of a text ('7th' -> '7',
    '123rd' -> '12'), NULL when the text does not start with a digit."""
    return F.expr(f"regexp_substr({ident(column)}, {literal(f'^[0-9]{{1,{int(max_digits)}}}')})")


def remove_first_sql(text: str, token: str) -> str:
    """SQL: delete the first occurrence of ``token`` anywhere in ``text``."""
    pos = f"instr({text}, {literal(token)})"
    return (f"CASE WHEN {pos} > 0 THEN concat(substring({text}, 1, {pos} - 1), "
            f"substring({text}, {pos} + {len(token)})) ELSE {text} END")


def first_last_name(column: str, suffix: str = "JR") -> Column:
    """Rewrite 'LAST, FIRST' as ' FIRST LAST' and drop the first suffix.

    The text after the last comma, one space, then the text before the first
    comma; nothing is trimmed, and a name without a comma is doubled.
    """
    c = ident(column)
    reordered = f"concat(substring_index({c}, ',', -1), ' ', substring_index({c}, ',', 1))"
    return F.expr(remove_first_sql(reordered, suffix))


def district_key_sql(prefix: str, district: str) -> str:
    return f"concat(coalesce({prefix}, 'NA'), '-', coalesce({district}, 'NA'))"


def district_key(prefix: str, district: str) -> Column:
    """Keys such as 'WI-3'; a NULL district is written 'NA', without padding."""
    return F.expr(district_key_sql(ident(prefix), ident(district)))


def canonical_district(column: str) -> Column:
    """True when a district text is the plain decimal text of a positive
    integer (digits only, no leading zero); NULL district gives false."""
    return F.expr(f"coalesce({ident(column)} RLIKE '^[1-9][0-9]*$', false)")


def district_number(column: str) -> Column:
    """District text read as an integer for ordering ('07' -> 7), NULL when
    it is not a whole number."""
    return F.expr(f"try_cast({ident(column)} AS INT)")


def _unaccented() -> dict[str, str]:
    """Each accented lower-case letter and the letter without its accents."""
    found = {}
    for letter in map(chr, range(0xC0, 0x2000)):
        plain = "".join(c for c in unicodedata.normalize("NFD", letter) if not unicodedata.combining(c))
        if letter.islower() and len(plain) == 1 and plain != letter:
            found[letter] = plain
    return found


_ACCENTED = _unaccented()


def bare_name_sql(name: str) -> str:
    """SQL: a name in lower case without accents, punctuation and a last 'jr' or
    'sr', its words separated by single spaces: ' Ána O'Neil-Roy, Jr.' ->
    'ana oneilroy'.  Empty if nothing is left."""
    plain = f"translate(lower({name}), {literal(''.join(_ACCENTED))}, {literal(''.join(_ACCENTED.values()))})"
    letters = f"trim(regexp_replace(regexp_replace({plain}, {literal(r'[^\p{L}\s]')}, ''), {literal(r'\s+')}, ' '))"
    return f"regexp_replace({letters}, '(^| )[js]r$', '')"
