"""Following running totals over event time."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.functions.sql import ident
from votedelta.session import ship_package


class Standings:
    """Totals of competitors, with the two highest at hand."""

    def __init__(self) -> None:
        self.totals: dict[Hashable, int] = {}
        # Highest total first; the number decides before competitors are compared.
        self.ranked: list[tuple[int, int, Hashable]] = []
        self.numbers: dict[Hashable, int] = {}

    def add(self, competitor: Hashable, amount: int) -> None:
        if amount or competitor not in self.totals:
            self.totals[competitor] = self.totals.get(competitor, 0) + amount
            number = self.numbers.setdefault(competitor, len(self.numbers))
            heappush(self.ranked, (-self.totals[competitor], number, competitor))

    def _top(self) -> tuple[int, int, Hashable] | None:
        while self.ranked and -self.ranked[0][0] != self.totals[self.ranked[0][2]]:
            heappop(self.ranked)  # an earlier total
        return self.ranked[0] if self.ranked else None

    def leader(self) -> tuple[Hashable, int, int] | None:
        """Competitor, total and margin, if one total is above 0 and all others."""
        first = self._top()
        if first is None or first[0] >= 0:
            return None
        held = []
        while (second := self._top()) and second[1] == first[1]:
            held.append(heappop(self.ranked))
        heappush(self.ranked, held[0])
        margin = -first[0] + (second[0] if second else 0)
        return (first[2], -first[0], margin) if margin > 0 else None


def lead_changes(moments: Iterable[tuple[object, Iterable[tuple[Hashable, int]]]]) -> Iterator[tuple]:
    """Moment, leader, total and margin whenever a new competitor leads; while
    the top is tied, the last leader remains."""
    standings, last = Standings(), None
    for moment, amounts in moments:
        for competitor, amount in amounts:
            standings.add(competitor, amount)
        now = standings.leader()
        if now and now[0] != last:
            last = now[0]
            yield moment, *now


def follow_leads(events: DataFrame, contest: str, moment: str, competitor: Sequence[str], amount: str) -> DataFrame:
    """Each moment at which a contest has a new leader.

    ``events`` add ``amount`` to a competitor's total at ``moment``.  The result
    has the contest, the moment, the competitor's columns, its ``total`` then and
    the ``margin`` to the next highest total, where everyone who ever appears in
    the contest stands at 0 until the first event.  NULL amounts count as 0, and
    events without a moment never happen.

    Events of one competitor and moment are summed before the shuffle.  Then one
    task replays a contest in order of time and keeps only the current totals in
    memory.
    """
    ship_package(events.sparkSession)
    happened = events.where(F.col(moment).isNotNull())
    # The rows without a moment come first and introduce every competitor.
    keys = [contest, *competitor]
    sums = happened.groupingSets([[*keys, moment], keys], *keys, moment).agg(F.coalesce(F.sum(amount), F.lit(0)).cast("long").alias("_amount"))
    rows = sums.repartition(contest).sortWithinPartitions(contest, moment)
    out = events.selectExpr(*map(ident, (contest, moment, *competitor)), "0L AS total", "0L AS margin").schema
    size = 1 + len(competitor)

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: list[pa.DataType] = []

        def read() -> Iterator[tuple]:
            for batch in batches:
                kinds[:] = batch.schema.types
                yield from zip(*(c.to_pylist() for c in batch.columns))

        for name, own in groupby(read(), itemgetter(0)):
            steps = ((at, ((row[1:size], 0 if at is None else row[-1]) for row in some)) for at, some in groupby(own, itemgetter(size)))
            found = [(name, at, *who, total, margin) for at, who, total, margin in lead_changes(steps)]
            if found:
                types = [kinds[0], kinds[size], *kinds[1:size], pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=out.fieldNames())

    return rows.mapInArrow(replay, out)
