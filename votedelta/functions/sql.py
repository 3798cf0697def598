"""Helpers for writing column expressions as Spark SQL text.

An expression given as one SQL string crosses from Python to the JVM in a
single call, where the equivalent chain of Column methods needs one call per
method; plans are identical either way.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """A string quoted as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def keys(names) -> str:
    return ", ".join(ident(n) for n in names)
