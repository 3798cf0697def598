import random
import re

import numpy as np
import pytest

from votedelta.llm import shingle_join
from votedelta.llm.components import components


def brute_force(rows, percent=85):
    def shingle_set(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    sets = [shingle_set(t) for _, t in rows]
    parent = list(range(len(rows)))
    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                parent[find(i)] = find(j)
    low = {}
    for i, (doc, _) in enumerate(rows):
        low[find(i)] = min(low.get(find(i), doc), doc)
    return sorted((doc, len(sets[i]), low[find(i)]) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [None, "", "  \n", "one", "One", "a b c", "A B c", "a b c d", "é É", "x y z"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(5, 120))
        for _ in range(rng.choice([1, 2, 9])):
            edited = base[:]
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append(" ".join(edited[:len(edited) - rng.randint(0, 6)]))
    texts += texts[-5:]
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, own int").repartition(3)
    assert sorted(map(tuple, shingle_join.similar_documents(docs).collect())) == brute_force(rows)


def test_no_documents(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {}
    for r in components(spark.createDataFrame(edges, "a long, b long")).collect():
        found.setdefault(r.root, set()).add(r.node)
    assert sorted(map(len, found.values())) == [2, 40, 41]


def test_form_letters_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Letters that differ in one name of 30 words are no near copies."""
    compared = []

    def links(docs, sets, pairs, size, percent):
        compared.append(pairs.count())
        return keep(docs, sets, pairs, size, percent)

    keep = shingle_join._links
    monkeypatch.setattr(shingle_join, "_links", links)
    letters = [(i, " ".join([f"w{k}" for k in range(15)] + [f"name{i}"] + [f"w{k}" for k in range(15, 29)])) for i in range(200)]
    found = shingle_join.similar_documents(spark.createDataFrame(letters, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert sum(compared) <= 200


def test_repeated_and_missing_ids_and_a_long_text(spark):
    base = [f"v{i}" for i in range(60)]
    rows = [(1, " ".join(base)), (1, " ".join(base[1:])), (None, " ".join(base[:-1])), (None, None), (2, "q " + " ".join(str(i) for i in range(150_000))),
            (3, " ".join(str(i) for i in range(150_000)))]
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(0, 0, None), (0, 56, 1), (1, 56, 1), (1, 57, 1), (2, 149_998, 2), (3, 149_997, 2)]


def test_parities_never_rule_out_a_link():
    rng = np.random.default_rng(4)
    for _ in range(300):
        n = int(rng.integers(1, 400))
        x = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        y = np.unique(np.concatenate([x[int(rng.integers(0, n // 4 + 1)):], rng.integers(0, 2**63, int(rng.integers(0, n // 4 + 1))).astype(np.uint64)]))
        bits = [np.frombuffer(shingle_join._parity(s), np.uint8) for s in (x, y)]
        assert shingle_join._different_bits(*bits) <= len(np.setxor1d(x, y))


def test_the_text_in_the_middle_of_a_family_is_its_pivot(spark):
    # Group 50 shares a token with each of its variants, which share only token 0 with each other.
    rows = [(50, t) for t in range(20)] + [(g, t) for g in range(40, 60) if g != 50 for t in (0, g % 19 + 1)]
    pivots = shingle_join._pivots(spark.createDataFrame(rows, "grp long, token long"))
    assert {r.token: r.pivot for r in pivots.collect()} == dict.fromkeys(range(20), 50)


def test_groups_meet_once_for_a_run_of_shared_shingles(spark):
    firsts = {1: [3, 4, 5, 6, 9], 2: [2, 4, 5, 6, 7, 9], 3: [8]}
    rows = [(grp, token, previous, grp, grp) for grp, first in firsts.items() for previous, token in zip([None, *first], first)]
    lists = spark.createDataFrame(rows, "grp long, token long, previous long, low long, high long")
    found = shingle_join._meetings(lists.where("grp = 1"), lists, "l.token = r.token and l.grp <> r.grp").collect()
    assert [tuple(r) for r in found] == [(1, 2), (1, 2)]  # at 4 and at 9
