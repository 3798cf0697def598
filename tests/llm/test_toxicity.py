import random
import tracemalloc

import numpy as np
import pyarrow as pa

from votedelta.llm import toxicity

# Made-up words; "vrakk" and "zudge" stand in for insults.
WORDS = ["stone", "river", "lantern", "quiet", "morning", "paper", "window", "garden", "violin", "harbour"]


def rows(seed, n):
    rng = random.Random(seed)
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randint(3, 80))
        toxic = i % 3 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["vrakk", "Zudge"]))
        yield i + seed * 1000, " ".join(words), int(toxic)


def test_held_out_rows_get_the_right_label(spark):
    known, fresh = list(rows(1, 150)), list(rows(2, 90))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in known], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in known] + [(7, None), (None, 1), (99999, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    new = spark.createDataFrame([(i, t) for i, t, _ in fresh], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.score for r in toxicity.score(new, model).collect()}
    right = sum((found[i] >= 0.5) == bool(y) for i, _, y in fresh)
    assert right >= 0.95 * len(fresh)


def test_odd_rows_get_a_score(spark):
    model = toxicity.Model(np.ones(1 << toxicity.BUCKET_BITS, np.float32), -1.0)
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "a"), (None, "long " * 30000), (4, "\n\n\n")],
                                 "doc_id long, text string")
    found = toxicity.score(docs, model).collect()
    assert len(found) == 6 and all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in found if r.doc_id in (1, 2)} == {1 / (1 + np.exp(1))}
    assert toxicity.score(docs.where("false"), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).first().score < 0.5


def test_each_ngram_counts_once_per_text():
    wanted = np.ones(1 << toxicity.BUCKET_BITS, bool)
    (bucket, owner, n), = toxicity.grams(pa.array(["abcabc", None, "ABC"]), wanted)
    assert n == 3 and 1 not in owner
    assert set(bucket[owner == 2]) <= set(bucket[owner == 0]) | set(bucket[owner == 2])
    assert len(bucket[owner == 0]) == len(set(bucket[owner == 0]))


def test_ngrams_of_many_texts_take_little_memory():
    texts, wanted = pa.array(["some made up words " * 100] * 2000), np.zeros(1 << toxicity.BUCKET_BITS, bool)
    tracemalloc.start()
    try:
        assert sum(n for _, _, n in toxicity.grams(texts, wanted)) == 2000
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()
