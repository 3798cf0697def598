"""Candidates linked over the years, on made-up names."""

import itertools
import random

from votedelta.plans import contests


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _link(spark, later, earlier):
    a = spark.createDataFrame([("S", "1", name, "D", votes) for name, votes in later], "state string, district string, candidate string, party string, candidate_votes long")
    b = spark.createDataFrame([(2016, "US House", "S", "2", name, "democrat", votes) for name, votes in earlier],
                              "year int, office string, state string, district string, candidate_normalized string, party string, votes long")
    return contests.returning_candidates(b, a).collect()


def test_spellings_that_match_and_that_do_not(spark):
    later = [("ÁNA DE LA CRÚZ Jr.", 5), ("Bo O'Neil-Roy", None), ("Cy Li", 1), ("", 1), ("Jr", 1), ("Dee  Smithe", 2), ("Dee  Smithe", 3)]
    earlier = [("de la cruz", 7), ("cruz", None), ("oneilroy", 1), ("li", 1), ("la", 1), ("lo", 1), ("smith", 1), ("smith", 2), ("smit", 1), ("", 1)]
    found = {(r.later_candidate, r.earlier_candidate): (r.later_votes, r.earlier_votes, r.exact) for r in _link(spark, later, earlier)}
    assert found == {("ÁNA DE LA CRÚZ Jr.", "de la cruz"): (5, 7, True), ("ÁNA DE LA CRÚZ Jr.", "cruz"): (5, 0, True), ("Bo O'Neil-Roy", "oneilroy"): (0, 1, True),
                     ("Cy Li", "li"): (1, 1, True), ("Dee  Smithe", "smith"): (5, 3, False)}


def test_links_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    words = sorted({"".join(draw.choice("ab") for _ in range(draw.randint(1, 7))) for _ in range(60)})
    names = words + [f"{a} {b}" for a, b in zip(words, reversed(words))]
    expected = set()
    for later, earlier in itertools.product(names, names):
        end, n = later.split()[-len(earlier.split()):], len(earlier.split())
        near = len(earlier.replace(" ", "")) >= 5 and _distance(" ".join(end), earlier) == 1
        if len(end) == n and (end == earlier.split() or near):
            expected.add((later, earlier))
    found = _link(spark, [(n, 1) for n in names], [(n, 1) for n in names])
    assert len(found) == len(expected) and {(r.later_candidate, r.earlier_candidate) for r in found} == expected
