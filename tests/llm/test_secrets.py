import hashlib
import random

from votedelta.llm import secrets


def made_up_rows(n, seed):
    """Made-up texts with made-up keys and with harmless long tokens."""
    rng = random.Random(seed)
    for i in range(n):
        key = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        card = "".join(rng.choice("0123456789") for _ in range(16))
        yield 2 * i, f"the client uses token = \"{key}\" for access", key, True
        yield 2 * i + 1, f"order {card} left the harbour this morning", card, False


def test_held_out_findings(spark):
    docs = spark.createDataFrame([(i, t, "src") for i, t, *_ in made_up_rows(60, 1)], "doc_id long, text string, source string")
    fresh = list(made_up_rows(40, 2))
    labelled = secrets.sure_labels(secrets.candidates(docs))
    assert labelled.groupBy("label").count().count() == 2
    new = spark.createDataFrame([(i, t, None, "clash") for i, t, *_ in fresh], "doc_id long, text string, source string, score string")
    found = {r.doc_id: r for r in secrets.scan(new, labelled).collect()}
    assert sum(found[i].is_secret == real for i, _, _, real in fresh) >= 0.95 * len(fresh)
    for i, text, key, _ in fresh:
        assert found[i].position == text.index(key) + 1 and found[i].candidate_sha256 == hashlib.sha256(key.encode()).hexdigest()


def test_odd_rows(spark):
    text = "a1" * 9 + " and " + "a1" * 9 + " " + "word " * 20000 + "b2" * 10
    docs = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, text, None), (3, text, None)], "doc_id long, text string, source string")
    out = secrets.scan(docs).collect()
    assert sorted((r.doc_id, r.position, r.length) for r in out) == [(3, 1, 18)] * 2 + [(3, 24, 18)] * 2 + [(3, len(text) - 19, 20)] * 2
    assert all(r.is_secret for r in out)  # nothing to learn from: every candidate stays
    assert secrets.scan(docs.where("false")).count() == 0


def test_assigned_values_and_every_place(spark):
    key = "k3" * 10  # made up for the test, like all values below
    texts = {
        "password = hunter2, then": ["hunter2"],
        'PASSWORD="p@ss w!rd" and': ["p@ss w!rd"],
        "{'api_key': 'abcdefghijklmnopqrstuvwx'}": ["abcdefghijklmnopqrstuvwx"],
        "passwd: a#b$c%d.": ["a#b$c%d"],
        "token = \"\" is empty, the secret garden is not": [],
        f"see {key} here, later token = {key}": [key, key],
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string").coalesce(1)
    found = sorted(secrets.candidates(docs).collect(), key=lambda r: (r.doc_id, r.position))
    for i, (text, values) in enumerate(texts.items()):
        own = [r for r in found if r.doc_id == i]
        assert [r.candidate for r in own] == values
        assert all(text[r.position - 1:].startswith(r.candidate) and text[:r.position - 1].endswith(r.before) for r in own)
    assert found[-2].before == "see " and found[-1].before.endswith("token = ")
