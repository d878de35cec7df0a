"""The corpus pipeline, stage by stage, on small invented documents."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    passage = " ".join(f"shared{i}" for i in range(60))
    clean = [(i, " ".join(f"w{i}x{k}" for k in range(50)), "en", "a", 5) for i in range(20)]
    copies = [(100 + i, " ".join(f"copy{k}" for k in range(80)), "en", "b", 5) for i in range(5)]
    own = [" ".join(f"own{i}w{k}" for k in range(60)) for i in range(3)]
    passages = [(200 + i, f"{passage} {own[i]}", None, None, 5) for i in range(3)]
    odd = [(300, None, "en", "a", None), (301, "", None, "a", 0), (302, "12 -- !", "en", "a", 7)]
    docs = spark.createDataFrame(clean + copies + passages + odd, SCHEMA)
    spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        seen[name] = docs.collect()
        if name != "tokens":
            assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
            assert {r.doc_id for r in seen[name]} >= set(range(20))
    assert {r.doc_id for r in seen["language"]}.isdisjoint({300, 301, 302})
    assert [r.doc_id for r in seen["near duplicates"] if 100 <= r.doc_id < 200] == [100]
    cut = {r.doc_id: r for r in seen["repeated passages"]}
    assert all(cut[200 + i].text == own[i] and cut[200 + i].n_chars == len(cut[200 + i].text) for i in range(3))
    assert all(cut[i].text == clean[i][1] and cut[i].n_chars == 5 for i in range(20))
    assert all(r.n_tokens == len(r.ids) > 0 for r in seen["tokens"])


def test_texts_without_repeats_pass_unchanged(spark, tmp_path):
    rows = [(1, None, None, "a", None), (2, "", "en", None, 0), (3, " a\n\n b ", "en", "a", 99), (None, "c", None, None, 1)]
    got = corpus_pipeline.drop_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, rows))
