import corpus_pipeline


def test_near_copies_with_repeated_rows_and_missing_ids(spark):
    def text(name, n=60):
        return " ".join(f"{name}{i}" for i in range(n))

    rows = [(1, text("a")), (1, text("a")), (2, text("a") + " more"), (None, text("a") + " other"),
            (None, text("b")), (None, text("b")), (None, text("b") + " more"), (3, text("c")), (3, text("a") + " last"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert out.columns == docs.columns
    kept = [(r.doc_id, r.text and r.text[0]) for r in out.collect()]
    assert sorted(kept, key=str) == [(1, "a"), (3, "c"), (4, None), (None, "b")]


def test_toxic_documents_go_and_all_columns_stay(spark, tmp_path):
    """Texts and labels are made up: every toxic one holds the word grumblefoo."""
    rows = [(i, ("grumblefoo " if i % 4 == 0 else "") + " ".join(f"word{i * k % 37}" for k in range(30)), 0.9) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, 0.1), (901, "", 0.1)], "doc_id long, text string, score double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    found = {r.doc_id: r for r in kept.collect()}
    assert not any(r.text and "grumblefoo" in r.text for r in found.values()) and len(found) == 302
    assert found[1].score == 0.9 and found[900].text is None


def test_leaking_texts_go_whatever_their_ids(spark, tmp_path):
    item = "which of these made up rivers is the longest one of all the eastern plains answer the Tormar"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, f"so {item} then", 1), (None, "clean text", 2), (7, item, 3), (7, "another clean one", 4), (8, None, 5), (9, "", 6)],
                                 "doc_id int, text string, key int")
    kept = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.key for r in kept.collect()) == [2, 4, 5, 6]
