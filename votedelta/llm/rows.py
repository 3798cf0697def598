"""Rows of Arrow batches in Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """All rows of a task, one at a time; with ``itertools.groupby`` over sorted
    rows a group of any size passes through little memory."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of plain columns such as ``"doc_id long, text string"``."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def record_batches(found: Iterable[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    """Batches of ``size`` rows each."""
    left = iter(found)
    while some := list(islice(left, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)
