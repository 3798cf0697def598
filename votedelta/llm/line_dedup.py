"""Removal of passages of lines that an earlier document already has.

Documents overlap if they share a run of lines with enough words.  The shortest
such run from each line on leads from a document to the first one that has it.
The two are aligned by patience diff on line hashes, and blocks of common lines
are deleted from the later document.  So are blocks that no single alignment
holds, as either document repeats them or has them in another order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.llm.tables import stored
from votedelta.session import ship_package


def _anchors(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Longest run of lines that occur once on either side, in both orders."""
    once = [{x: i for i, x in enumerate(side) if count[x] == 1} for side in (a, b) for count in (Counter(side),)]
    common = [(i, once[1][x]) for x, i in once[0].items() if x in once[1]]
    tops, tails, before = [], [], []
    for k, (_, j) in enumerate(common):
        at = bisect_left(tops, j)
        before.append(tails[at - 1] if at else -1)
        tops[at:at + 1] = [j]
        tails[at:at + 1] = [k]
    out, k = [], tails[-1] if tails else -1
    while k >= 0:
        out.append(common[k])
        k = before[k]
    return out[::-1]


def common_lines(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of places at which patience diff aligns equal lines."""
    out, work = [], [(0, len(a), 0, len(b))]
    while work:
        i, i_end, j, j_end = work.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            out.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        found = [(x + i, y + j) for x, y in _anchors(a[i:i_end], b[j:j_end])]
        for x, y in [*found, (i_end, j_end)] if found else ():
            work.append((i, x, j, y))
            i, j = x + 1, y + 1
        out += found
    return sorted(out)


def runs(weight: list[int], least: int) -> Iterator[tuple[int, int]]:
    """Start and end of the shortest run of total weight ``least`` from each line
    with words on.  Any block of that weight holds the one from its first words."""
    end = total = 0
    for start, own in enumerate(weight):
        while total < least and end < len(weight):
            total += weight[end]
            end += 1
        if total < least:
            return
        if own:
            yield start, end
        total -= own


def copies_elsewhere(a: list[int], b: list[int], weight: list[int], least: int, gone: set[int]) -> list[int]:
    """Lines of ``b`` but for those ``gone``, in runs that ``a`` has anywhere."""
    if sum(w for j, w in enumerate(weight) if j not in gone) < least:
        return []
    left = [None if j in gone else x for j, x in enumerate(b)]
    known, out = dict(zip(b, weight)), set()
    # Read forwards, the shortest runs cover a block from its first words on, backwards up to its last.
    for way in (1, -1):
        earlier, later, places = a[::way], left[::way], range(len(b))[::way]
        held = {tuple(earlier[i:j]) for i, j in runs([known.get(x, least) for x in earlier], least)}
        for i, j in runs([known.get(x, least) for x in later], least):
            if tuple(later[i:j]) in held:
                out.update(places[i:j])
    return sorted(out)


def common_blocks(a: list[int], b: list[int], weight: list[int], least: int) -> list[int]:
    """Lines of ``b`` in runs that both sides have, of total weight ``least``,
    wherever these stand and however often."""
    out, run, last = [], [], (-2, -2)
    for i, j in [*common_lines(a, b), (-9, -9)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if sum(weight[k] for k in run) >= least:
                out += run
            run = []
        run.append(j)
        last = (i, j)
    return out + copies_elsewhere(a, b, weight, least, set(out))


def remove_copied_lines(docs: DataFrame, least_words: int = 10) -> DataFrame:
    """``docs`` with copied lines deleted from ``text``, and ``removed_lines``.

    Blocks of lines that an earlier document has go if they hold ``least_words``
    words or more, however many documents have them.  Documents are
    ordered by doc_id; rows that repeat both doc_id and text are one document
    and are treated alike.  White space around a line does not matter.  Null and
    empty texts stay as they are.  All other columns are kept, whatever their
    names, except that ``removed_lines`` replaces one of that name.
    """
    ship_package(docs.sparkSession)
    whole = docs.select(F.struct(*docs.columns).alias("doc")).withColumn(
        "own", F.expr("struct(doc.doc_id as id, xxhash64(doc.text) as text)"))
    id_type = dict(docs.dtypes)["doc_id"]

    def add_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Hashes of integers are the same in every Python process.
            found = [list({hash(tuple(x[i:j])) for i, j in runs(w, least_words)}) for x, w in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=["id", "text", "line", "words", "runs"])

    lines = whole.where("doc.text <> ''").selectExpr("own", "transform(split(doc.text, '\\n'), x -> trim(x)) as line").selectExpr(
        "own.id", "own.text", "transform(line, x -> xxhash64(x)) as line", "transform(line, x -> if(x = '', 0, size(split(x, '\\\\s+')))) as words")
    lines = stored(lines.mapInArrow(add_runs, f"id {id_type}, text long, line array<long>, words array<int>, runs array<long>").selectExpr(
        "struct(id, text) as own", "line", "words", "runs")).dropDuplicates(["own"])
    each = lines.selectExpr("own", "explode(runs) as run")
    leads = stored(each.groupBy("run").agg(F.count("*").alias("n"), F.min("own").alias("first")).where("n > 1").drop("n"))
    pairs = each.join(leads, "run").where("first < own").select("own", "first").distinct()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [common_blocks(a.as_py(), b.as_py(), w.as_py(), least_words) for a, b, w in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.list_(pa.int32()))], names=["id", "text", "gone"])

    joined = pairs.join(lines.selectExpr("own", "line as later", "words"), "own").join(
        lines.selectExpr("own as first", "line as earlier"), "first")
    gone = joined.select("own.id", "own.text", "earlier", "later", "words").mapInArrow(
        align, f"id {id_type}, text long, gone array<int>").where("size(gone) > 0")
    gone = stored(gone.groupBy(F.expr("struct(id, text)").alias("own")).agg(F.expr("array_distinct(flatten(collect_list(gone)))").alias("gone")))
    # The deletions grow with the documents, so they are never broadcast.
    kept = whole.join(gone.withColumnRenamed("own", "other").hint("merge"), F.expr("own <=> other"), "left").withColumn("text", F.expr(
        "if(gone is null, doc.text, array_join(filter(split(doc.text, '\\n'), (x, i) -> not array_contains(gone, i)), '\\n'))"))
    return kept.select(F.col("doc").withField("text", F.col("text")).withField("removed_lines", F.expr("coalesce(size(gone), 0)")).alias("doc")).select("doc.*")
