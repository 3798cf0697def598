import random

import numpy as np
import pytest

from votedelta.llm import suffix_dedup as sd


def brute_force(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for t in raw:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    for t in raw:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        gone = gone[:-1]
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        yield len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone) if not g)


def made_up_texts(seed, length):
    rng = random.Random(seed)
    word = lambda n: "".join(rng.choice("abé \n") for _ in range(n))
    passages = [word(n) for n in (length - 2, length, length + 5, 3 * length)]
    texts = [None, "", "a", "a" * (3 * length), "ab" * (2 * length), "\0" * (2 * length), word(9000)]
    for _ in range(30):
        texts.append(word(rng.randint(0, 90)) + rng.choice(passages) + word(rng.randint(0, 90)) + rng.choice(["", *passages]))
    return texts + texts[-4:]


@pytest.mark.parametrize("seed, windows", [(2000, 300_000), (3, 51), (4, 17)])
def test_equals_brute_force(spark, monkeypatch, seed, windows):
    monkeypatch.setattr(sd, "SORT_WINDOWS", windows)
    texts = made_up_texts(seed, 48)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, own int").repartition(3)
    out = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in sd.remove_repeats(docs, 48).collect()}
    for i, expected in enumerate(brute_force(texts, 48)):
        assert out[i] == expected, i


def test_suffix_order_is_lexicographic():
    rng = random.Random(3)
    for letters in ("ab", "a", "abcd\0", "zyx"):
        text = "".join(rng.choice(letters) for _ in range(400)).encode()
        padded = np.frombuffer(text + bytes(40), np.uint8)
        wanted = np.array([i < 400 and rng.random() < 0.6 for i in range(440)])
        order = sd.suffix_order(padded, wanted, 40).tolist()
        assert sorted(order) == np.flatnonzero(wanted).tolist()
        keys = [padded.tobytes()[i:i + 40] for i in order]
        assert keys == sorted(keys)


def test_no_rows(spark):
    assert sd.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
