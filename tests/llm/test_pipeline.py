"""The stages of the corpus pipeline, one after another over small documents made up for the test."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("bdfglmnprst", k=2)) + rng.choice("aeiou") + rng.choice("lmnrst")
    text = lambda n: " ".join(rng.choice(["the", "of", "and", word(), word(), word()]) for _ in range(n))
    common, item = text(60), text(40)
    rows = {1: text(300), 2: text(300), 4: "# " * 50, 5: f"{text(90)} {common} {text(90)}", 6: f"{text(89)} six {common} six {text(89)}", 7: f"{text(50)} {item} {text(50)}", 8: None}
    rows[3] = rows[1] + " more"
    columns = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_removed string"
    spark.createDataFrame([(k, v, None, "made up", 0, "own", f"own {k}") for k, v in rows.items()], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        if i < 4:
            assert spark.read.parquet(f"{tmp_path}/{i}").schema == docs.schema
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert left == [{1, 2, 3, 5, 6, 7}, {1, 2, 5, 6, 7}, {1, 2, 5, 6, 7}, {1, 2, 5, 6}, {1, 2, 5, 6}]
    own = {r.doc_id: (r.kept, r.n_removed) for r in spark.read.parquet(f"{tmp_path}/3").collect()}
    assert own == {k: ("own", f"own {k}") for k in own}
    assert len(spark.read.parquet(f"{tmp_path}/2").where("doc_id = 6").first().text.split()) == 180
