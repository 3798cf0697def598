"""Periodic runs equal those found by extending every stretch."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from votedelta.llm import periodic_runs, queries
from votedelta.llm.textblocks import blocks, words


def _brute(said):
    found = {}
    for q in range(1, len(said) // 4 + 1):
        i = 0
        while i + q < len(said):
            j = i
            while j + q < len(said) and said[j] == said[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


_passage = st.tuples(st.lists(st.sampled_from("abcdef"), min_size=1, max_size=5), st.integers(1, 30)).map(lambda p: (p[0] * 30)[:p[1]])


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(_passage, max_size=5).map(lambda parts: sum(parts, [])), min_size=1, max_size=5))
def test_runs_of_small_texts(texts):
    (block,) = blocks(pa.array([" ".join(t) for t in texts]))
    w = words(block.data, block.offsets, lower=False)
    want = [(int(w.bounds[i]) + s, length, q) for i, t in enumerate(texts) for s, length, q in _brute(t)]
    assert periodic_runs.find_runs(w) == sorted(want)


def test_many_left_words_before_one_phrase():
    said = sum((["over", "and", "over", "and", "over", "and", f"w{i}"] for i in range(3000)), []) + ["x"] * 9
    (block,) = blocks(pa.array([" ".join(said)]))
    assert periodic_runs.find_runs(words(block.data, block.offsets, lower=False))[-1] == (21000, 9, 1)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "no no  no\tno no no yes"), (4, "no no  no\tno no no yes"), (None, "a b A b a b a b"),
            (5, "é é é é é é é é é é é é"), (6, "ab " * 200_000)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, runs string, start int")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()))
    assert got == [(0, [], "a b A b a b a b"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 6, 1)], "no yes"), (4, [(0, 6, 1)], "no yes"),
                   (5, [(0, 6, 1)], "é é"), (6, [(0, 200_000, 1)], "ab")]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
    top = {r.doc_id: tuple(r)[1:6] for r in queries.run_digests(docs).collect()}
    assert top[1] == (0, None, None, None, None) and top[4] == (1, 0, 6, 1, 6000)
