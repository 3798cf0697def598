"""Party codes from raw party labels.

A label is coded by its first character.  Rules are an ordered list of
(first characters, code) pairs; the first rule whose characters contain the
label's first character wins, anything else (including NULL and the empty
label) gets the default code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from votedelta.functions.sql import ident, literal

# Later-year feeds: only an upper-case first letter counts, so the misspelt
# 'Republician' is R and 'democrat' is not D.
STRICT_RULES: tuple[tuple[str, str], ...] = (("D", "D"), ("R", "R"))

# Earlier-year precinct archive: either case counts, and a leading comma is
# read as D.
LOOSE_RULES: tuple[tuple[str, str], ...] = (("Dd,", "D"), ("Rr", "R"))

OTHER = "O"


def party_code_sql(label_sql: str, rules: Sequence[tuple[str, str]] = STRICT_RULES,
                   default: str = OTHER) -> str:
    """The party code of the SQL expression ``label_sql``, as SQL text."""
    first = f"substring({label_sql}, 1, 1)"
    branches = " ".join(
        f"WHEN {first} IN ({', '.join(literal(c) for c in chars)}) THEN {literal(code)}"
        for chars, code in rules)
    if not branches:
        return literal(default)
    return f"CASE {branches} ELSE {literal(default)} END"


def party_code(label: Column | str, rules: Sequence[tuple[str, str]] = STRICT_RULES,
               default: str = OTHER) -> Column:
    """Code a raw party label (a column name or a Column) as D, R or the
    default."""
    if isinstance(label, str):
        return F.expr(party_code_sql(ident(label), rules, default))
    col = label
    first = F.substring(col, 1, 1)
    expr = None
    for chars, code in rules:
        test = first.isin(list(chars))
        expr = F.when(test, F.lit(code)) if expr is None else expr.when(test, F.lit(code))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
