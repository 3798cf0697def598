"""Readers for raw landed feed files.

Result feeds land as text: comma files with a header (some with bare carriage
returns as line ends, fields quoted with doubled quotes inside) and
headerless semicolon files whose columns are known only by position.  Both
are read with declared schemas; raw header texts are rewritten into
identifier column names first.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from votedelta.functions.sql import ident
from votedelta.sources.schemas import POSITIONAL_FIELDS


def clean_header(raw: str) -> str:
    """An identifier for a raw header text: lower case, each run of other
    characters replaced by one underscore, a leading digit prefixed by 'x'.
    Underscores, not dots, because Spark reads a dot as field access."""
    name = re.sub(r"[^0-9a-z]+", "_", raw.strip().lower()).strip("_")
    if not name:
        name = "x"
    if name[0].isdigit():
        name = "x_" + name
    return name


def clean_headers(raw: Sequence[str]) -> list[str]:
    """Identifiers for a header row, made unique with numeric suffixes."""
    seen: dict[str, int] = {}
    out = []
    for text in raw:
        base = clean_header(text)
        count = seen.get(base, 0)
        seen[base] = count + 1
        out.append(base if count == 0 else f"{base}_{count + 1}")
    return out


#: Stands for an unquoted blank while a file is read; no file contains it.
_BLANK = "\x00"


def _typed(rows: DataFrame, schema: StructType, missing: str | None) -> DataFrame:
    """Text columns unchanged but for ``missing``, all others cast; blanks and 'NA'
    are missing there and any other text that does not fit the type fails the query."""
    def text(name: str) -> Column:
        return F.col(name) if missing is None else F.nullif(name, F.lit(missing)).alias(name)

    return rows.select(*(
        text(f.name) if f.dataType == StringType()
        else F.expr(f"cast(CASE WHEN trim({ident(f.name)}) NOT IN ('', 'NA') THEN trim({ident(f.name)}) END AS {f.dataType.simpleString()})").alias(f.name)
        for f in schema))


def _options(line_breaks: bool, line_sep: str | None) -> dict[str, str]:
    options = {"quote": '"', "escape": '"', "nullValue": _BLANK, "mode": "FAILFAST", "maxCharsPerColumn": "-1",
               "multiLine": str(line_breaks).lower()}
    return options | ({"lineSep": line_sep} if line_sep else {})


def read_comma_file(spark: SparkSession, paths: str | Sequence[str], schema: StructType,
                    line_sep: str | None = None, line_breaks: bool = True, missing: str | None = "NA") -> DataFrame:
    """Read comma files that have a header row, using declared column types.

    The header's raw texts are cleaned into identifiers and must match the
    declared names in order; a file whose header differs from the first one's
    fails the query.  ``line_sep='\\r'`` reads files whose lines end in a bare
    carriage return.  Text arrives as written: doubled quotes inside a quoted
    field are one quote, and quoted fields keep separators, line breaks and
    outer white space.  Only an unquoted blank and the text ``missing`` are
    NULL; None keeps all text.  In other columns blanks and 'NA' are NULL.

    Each file is read by one task, since a line break may lie inside a field.
    Without such line breaks, ``line_breaks=False`` lets Spark split large files.
    """
    options = _options(line_breaks, line_sep) | {"header": "true"}
    header = spark.read.options(**options).csv(paths).columns
    names = clean_headers(header)
    if names != schema.fieldNames():
        raise ValueError(f"header {header} does not match declared columns {schema.fieldNames()}")
    # With the raw names Spark compares every file's own header as it reads it.
    raw = StructType([StructField(text, StringType()) for text in header])
    return _typed(spark.read.options(**options, enforceSchema="false").schema(raw).csv(paths).toDF(*names), schema, missing)


def read_semicolon_file(spark: SparkSession, paths: str | Sequence[str],
                        schema: StructType = POSITIONAL_FIELDS, line_breaks: bool = True,
                        missing: str | None = None) -> DataFrame:
    """Read headerless ';' files into the declared positional columns, with the
    rules of ``read_comma_file``; a line with more or fewer fields fails the query."""
    raw = StructType([StructField(name, StringType()) for name in schema.fieldNames()])
    return _typed(spark.read.options(**_options(line_breaks, None), sep=";", header="false").schema(raw).csv(paths), schema, missing)
