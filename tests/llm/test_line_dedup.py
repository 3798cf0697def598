import random

from votedelta.llm import line_dedup as ld


def text(rng, n):
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(12)) for _ in range(n)]


def test_alignment_keeps_order_and_equality():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.randrange(9) for _ in range(rng.randrange(14))] for _ in range(2))
        found = ld.common_lines(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(x < u and y < v for (x, y), (u, v) in zip(found, found[1:]))
    a = rng.sample(range(1000), 60)
    b = a[:20] + [-1, -2] + a[25:]
    assert [j for _, j in ld.common_lines(a, b)] == [j for j, x in enumerate(b) if x >= 0]


def test_repeated_and_swapped_passages():
    p, q = [1, 0, 2, 3], [4, 5, 6]  # 0 is an empty line
    words = {0: 0, 3: 1, 6: 1}

    def kept(a, b):
        gone = ld.common_blocks(a, b, [words.get(x, 6) for x in b], 10)
        assert len(gone) == len(set(gone))
        return [x for j, x in enumerate(b) if j not in gone]

    assert kept([10, *p, 11, *p, 12], [20, *p, 21]) == [20, 21]
    assert kept([10, *p, 11], [20, *p, 21, *p, 22, *p]) == [20, 21, 22]
    assert kept([10, *p, 11, *q, 12], [20, *q, 21, *p, 22]) == [20, 21, 22]
    assert kept([10, 1, 11, 1, 12], [20, 1, 21, 3, 6]) == [20, 1, 21, 3, 6]


def test_no_common_run_remains():
    rng = random.Random(8)
    for _ in range(500):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(16))] for _ in range(2))
        gone = ld.common_blocks(a, b, b, 8)
        left = [-1 if j in gone else x for j, x in enumerate(b)]
        parts = {tuple(a[i:j]) for i in range(len(a)) for j in range(i + 1, len(a) + 1)}
        assert not any(tuple(left[i:j]) in parts and sum(left[i:j]) >= 8 for i in range(len(b)) for j in range(i + 1, len(b) + 1))


def test_copied_passages_go_from_later_documents(spark):
    rng = random.Random(5)
    passage, footer = text(rng, 4), text(rng, 1)
    own = {i: text(rng, 5) for i in range(40)}
    bodies = {i: own[i] + footer for i in range(40)}  # the first document alone keeps the footer
    bodies[7] = own[7][:2] + passage + own[7][2:] + footer
    bodies[9] = passage + own[9]
    bodies[30] = own[30] + ["short line"] + passage[1:]
    bodies[31] = bodies[3]
    rows = [(i, "\n".join(b), "x") for i, b in bodies.items()] + [(50, None, "x"), (51, "", "x"), (52, "\n\n", "x"), (53, "hm", "x"), (54, "hm", "x")]
    docs = spark.createDataFrame(rows + rows[9:10], "doc_id long, text string, own string").repartition(4)
    out = ld.remove_copied_lines(docs)
    assert out.columns == ["doc_id", "text", "own", "removed_lines"]
    found = sorted((r.doc_id, r.text) for r in out.where("text is not null").collect())
    expected = {i: t for i, t, _ in rows if t is not None}
    expected |= {i: "\n".join(b[:-1]) for i, b in bodies.items() if i and b[-1:] == footer}
    expected[9] = "\n".join(own[9])
    expected[30] = "\n".join(own[30] + ["short line"])
    expected[31] = ""
    assert found == sorted([*expected.items(), (9, expected[9])])


def test_many_copies_of_one_document(spark):
    rng = random.Random(6)
    lines = text(rng, 6)
    rows = [(i, "\n".join([*lines[:3], *text(rng, 1), *lines[3:]])) for i in range(60)]
    out = ld.remove_copied_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.removed_lines for r in out.collect()} == {i: 6 if i else 0 for i in range(60)}
    assert ld.remove_copied_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_lines_between_different_neighbours(spark):
    rng = random.Random(7)
    long, pair = text(rng, 1), ["five words stand in here", "and five more in this"]
    rows = [(i, "\n".join([*text(rng, 1), *long, *text(rng, 1), *pair, *text(rng, 1), pair[i % 2], *text(rng, 1)])) for i in range(30)]
    out = ld.remove_copied_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = {i: [x for k, x in enumerate(t.split("\n")) if not i or k not in (1, 3, 4)] for i, t in rows}
    assert {r.doc_id: r.text.split("\n") for r in out.collect()} == kept
