import random
from collections import Counter

from votedelta.llm import benchmark_leaks as bl


def made_up(rng, n):
    return [rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.4 else f"w{rng.randrange(4000)}" for _ in range(n)]


def test_common_subsequence_equals_the_table_method():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 14))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert bl.common_subsequence(bl._masks(a), len(a), b) == table[-1][-1]


def test_copied_and_reworded_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(2)
    items = [made_up(rng, rng.randint(14, 60)) for _ in range(30)]
    docs, expected = [], set()
    for i in range(240):
        body = made_up(rng, rng.randint(5, 400))
        if i % 3 == 0:
            k = rng.randrange(len(items))
            leak = items[k][:]
            if i % 2:  # reworded: some words replaced, not the answer
                for at in rng.sample(range(len(leak) - 5), len(leak) // 8):
                    leak[at] = "changed"
            at = rng.randrange(len(body) + 1)
            body[at:at] = [w.upper() for w in leak] if i % 5 == 0 else leak
            expected.add((i, k))
        docs.append((i, " ".join(body), "clash"))
    docs += [(900, None, ""), (901, "", ""), (902, " \n ", ""), (903, "the", ""), docs[0]]
    bench = [(k, " ".join(w)) for k, w in enumerate(items)] + [(80, None), (81, ""), (82, "  ")]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(3)
    asked = spark.createDataFrame(bench, "item_id long, text string")
    for size in (5000, 12):
        assert {(r.doc_id, r.item_id) for r in bl.find_leaks(table, asked, block_items=size).collect()} == expected
    assert bl.find_leaks(table, asked.where("false")).count() == 0
    assert bl.find_leaks(table.where("false"), asked).count() == 0


def test_items_are_found_whichever_words_are_replaced(spark):
    """The rarest or the most frequent quarter of an item's words is replaced; every
    word of these made-up texts is too frequent to tell much alone."""
    rng = random.Random(4)

    def text(n):
        return [f"w{int(300 * rng.random() ** 2)}" for _ in range(n)]

    bodies = [text(300) for _ in range(400)]
    count = Counter(word for body in bodies for word in set(body))
    items = [text(32) for _ in range(20)]
    docs = [(i, " ".join(body)) for i, body in enumerate(bodies)]
    for k, item in enumerate(items):
        order = sorted(range(27), key=lambda i: count[item[i]])
        for first, places in ((1000, order[:8]), (2000, order[-8:])):
            leak = [f"new{i}" if i in places else word for i, word in enumerate(item)]
            docs.append((first + k, " ".join(bodies[k][:50] + leak + bodies[k][50:])))
    found = bl.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(first + k, k) for first in (1000, 2000) for k in range(20)}


def test_only_texts_with_enough_of_the_words_are_compared_in_order(monkeypatch):
    compared = []
    monkeypatch.setattr(bl, "common_subsequence", lambda *a, f=bl.common_subsequence: compared.append(a) or f(*a))
    rng = random.Random(4)
    for _ in range(300):
        item = [rng.randrange(12) for _ in range(rng.randint(1, 14))]
        text = [rng.choice(item) if rng.random() < 0.8 else rng.randrange(40) for _ in range(rng.randint(0, 30))]
        own, size, compared[:] = bl.Sequence(item, 0.7, 0.85, 5), len(item), []
        share, enough = own.leaked_share(text), size - len(set(item) - set(text)) >= 0.7 * size
        assert bool(compared) == enough
        whole = bl.common_subsequence(bl._masks(item), size, text) / size
        answer = bl.common_subsequence(bl._masks(item[-5:]), min(5, size), text)
        assert share == (whole if whole >= 0.85 or whole >= 0.7 and 2 * answer > min(5, size) else None)


def test_only_texts_go_through_python(spark):
    docs = spark.range(3).selectExpr("id as doc_id", "'nothing of note' as text")
    plan = bl.find_leaks(docs, docs.selectExpr("doc_id as item_id", "text"))._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "ExistingRDD" not in plan
