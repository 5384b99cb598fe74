"""All stages of the corpus pipeline on planted documents; every text is made up."""

from __future__ import annotations

import random

import corpus_pipeline


def test_planted_documents_go_and_clean_ones_stay(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = {i: text(80) for i in range(400)}
    for i in range(0, 120, 2):  # toxic by two made-up words
        docs[i] += " vilex gromp vilex gromp"
    near = docs[301].split()
    near[40] = "changed"
    item, passage = text(40), text(60)
    docs |= {500: docs[301], 501: " ".join(near), 502: f"{text(30)} {item} {text(30)}", 503: f"{text(30)} {passage} {text(30)}",
             504: f"{text(30)} {passage} {text(30)}", 505: None, 506: "", 507: text(50) + " vilex gromp vilex gromp"}
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in docs.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 2 == 0 and i < 120)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    frame, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = frame
        stage(spark, frame, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        frame = spark.read.parquet(f"{tmp_path}/{k}")
        kept[name] = {r.doc_id for r in frame.select("doc_id").collect()}
        assert name == "packing" or frame.columns == before.columns
        if name == "repeated passages":
            left = {r.doc_id: r for r in frame.where("doc_id in (503, 504, 505)").collect()}
            assert passage in left[503].text and passage not in left[504].text and left[504].n_chars == len(left[504].text)
            assert left[505].text in (None, "")
    toxic = {*range(0, 120, 2), 507}
    assert kept["toxicity"] == docs.keys() - toxic
    assert kept["near duplicates"] == kept["toxicity"] - {500, 501} == kept["repeated passages"]
    assert kept["benchmark passages"] == kept["repeated passages"] - {502} == kept["packing"]
