import numpy as np

from votedelta.llm import hamming_index as hi


def test_probing_finds_every_code_within_the_radius():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((700, 32))
    index = hi.build(np.arange(700), vectors, hi.learn_rotation(vectors))
    for row in range(0, 700, 90):
        distance = np.unpackbits(index.codes ^ index.codes[row], axis=1).sum(axis=1)
        for radius in (0, 1, 3, 4, 7, 9, 13, 32):
            assert set(hi.within(index, index.codes[row], radius)) == set(np.flatnonzero(distance <= radius))


def test_queries_of_a_group_compare_each_row_once(monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((900, 24)).round(1)
    ids = rng.integers(0, 600, 900)  # some ids repeat with other vectors
    rotation = hi.learn_rotation(vectors)
    index, compared = hi.build(ids, vectors, rotation), []
    distances = hi._distances
    monkeypatch.setattr(hi, "_distances", lambda index, rows, codes: compared.extend(rows) or distances(index, rows, codes))
    together = hi.nearest(index, ids[:30], vectors[:30], index.codes[:30], 15)
    assert len(compared) == len(set(compared))
    for q, (rows, score) in enumerate(together):
        (alone, same), = hi.nearest(index, ids[q:q + 1], vectors[q:q + 1], index.codes[q:q + 1], 15)
        assert ids[rows].tolist() == ids[alone].tolist() and score.tolist() == same.tolist()
        assert ids[q] not in ids[rows] and len(rows) == 15
        assert np.allclose(score, vectors[rows] @ vectors[q])


def test_no_probe_once_every_row_is_compared(monkeypatch):
    vectors = np.random.default_rng(8).standard_normal((500, 32))
    index, found, probe = hi.build(np.arange(500), vectors, np.eye(32)), [], hi.probe
    monkeypatch.setattr(hi, "probe", lambda *a: found.append(probe(*a)) or found[-1])
    assert all(len(rows) == 20 for rows, _ in hi.nearest(index, np.arange(32), vectors[:32], index.codes[:32], 20))
    assert len(found[-1]) == 500 and all(len(rows) < 500 for rows in found[:-1])


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 20)) * rng.choice([0.5, 1, 3], (1500, 1))
    vectors[5:40] = vectors[4]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(5000, None, ""), (5020, [0.0] * 20, ""), (5040, [float("nan")] * 20, ""), (5060, [None] * 20, ""), (5080, [1.0], ""),
           (5100, [float("inf")] * 20, ""), (None, [1.0] * 20, "")]
    table = spark.createDataFrame(rows + rows[:30] + odd, "vec_id long, embedding array<double>, score string")
    out = hi.search(table, table.where("vec_id % 20 = 0"), k=10, block_rows=600, query_rows=200).collect()
    found = {}
    for r in out:
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, got in found.items():
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(1500), -score.round(9))) if i != q][:10]
        assert [r for r, *_ in sorted(got)] == list(range(1, 11))
        assert all(abs(s - score[i]) < 1e-9 for _, i, s in got)
        hits += len(set(best) & {i for _, i, _ in got})
    assert hits >= 0.9 * 10 * len(found)


def test_float_vectors_are_shuffled_as_floats(spark):
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((300, 12)))]
    rows += rows[:9] + [(400, None), (401, [0.0, -0.0] * 6), (402, [None] + [1.0] * 11), (403, [float("-inf")] * 12), (None, [1.0] * 12)]
    floats = spark.createDataFrame(rows, "vec_id long, embedding array<float>").localCheckpoint()
    doubles = floats.withColumn("embedding", floats.embedding.cast("array<double>"))
    found, same = (hi.search(table, table.where("vec_id % 3 = 0"), k=5, block_rows=100) for table in (floats, doubles))
    assert "array<double>" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(found.collect()) == sorted(same.collect()) and found.count() == 500


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    out = hi.search(table, table.where("vec_id = 0")).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(out, key=lambda r: r["rank"])] == [(1, 2, 1.0), (2, 1, 0.0)]
    assert hi.search(table.where("false"), table).count() == 0
