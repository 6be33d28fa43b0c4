"""Stages on documents with missing and shared ids; all texts are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ana", "elo", "iru", "oma", "uti", "este", "ondo")]


def prose(seed, n=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)


def kept(docs):
    return sorted(r["text"] for r in docs.collect())


def test_copies_go_and_single_texts_stay_whatever_their_ids(spark):
    one, two, three, four = (prose(i) for i in range(4))
    # Copies under one id and without one; a single text that shares the id of a copied one.
    docs = table(spark, [(1, "a", one), (1, "a", one), (None, "a", two), (None, "a", two), (3, "a", three), (4, "a", three), (4, "a", four)])
    assert kept(corpus_pipeline.drop_near_copies(spark, docs, "")) == sorted([one, two, three, four])


def test_toxic_rows_go_whatever_their_ids(spark, tmp_path):
    rows = [(i, "a", prose(i) + (" vile scum" if i % 4 == 0 else "")) for i in range(600)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1.0, int(i % 4 == 0)) for i in range(600)], "doc_id long, quality double, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean, toxic = prose(1001), prose(1002) + " vile scum"
    docs = table(spark, [(None, "a", toxic), (None, "a", clean), (7, "a", toxic), (7, "a", clean)])
    assert kept(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))) == [clean, clean]


def test_rows_without_ids_are_mixed_one_by_one(spark):
    docs = table(spark, [(None, "ab"[i % 2], prose(i)) for i in range(400)])
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    # Half of 16,000 words each; weights 5 and 2 make it 11,428 and 4,571 in documents of 40.
    assert {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()} == {"a": 285, "b": 114}


def test_columns_keep_their_names_and_values_through_every_stage(spark, tmp_path):
    names = ["_id", "_order", "_row", "_use", "_times", "_doc", "_mix", "_base", "row", "doc", "times", "id"]
    rows = [(i, "ab"[i % 2], prose(i) + (" vile scum" if i % 4 == 0 else "")) for i in range(600)]
    docs = table(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1.0, int(i % 4 == 0)) for i in range(600)], "doc_id long, quality double, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_then = stage(spark, docs, str(tmp_path))
        assert docs_then.columns == docs.columns
        docs = docs_then
    left = docs.collect()
    assert left and all(r[name] == f"{name}{r['doc_id']}" for r in left for name in names)
    assert corpus_pipeline.pack(spark, docs, str(tmp_path)).count() >= len(left)


def test_very_long_runs_of_spaces_are_packed(spark):
    text = "a" + " " * 1_000_000 + "b"
    packed = corpus_pipeline.pack(spark, table(spark, [(1, "a", text), (2, "a", "short")]), "")
    # One token for each space but the last, which joins the word after it.
    assert {tuple(r) for r in packed.select("doc_id", "doc_tokens").collect()} == {(1, 1_000_002), (2, 2)}
