"""The whole pipeline on the small tables and on odd ones."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stages_keep_good_documents_once(spark, request, folder):
    sf_dir = request.getfixturevalue(folder)
    docs = given = spark.read.parquet(f"{sf_dir}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf_dir).cache()
        assert docs.columns == given.columns
        left.append(docs.count())
    assert given.count() * 0.7 < left[0] < given.count()
    assert left[0] > left[1] >= left[2] > given.count() * 0.5
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id")
    lost = given.where("length(trim(text)) > 0").join(good, "doc_id").select("text").exceptAll(docs.select("text"))
    assert lost.count() < 0.35 * good.count()  # copies of kept documents
    encoded = corpus_pipeline.encode(spark, corpus_pipeline.mix(spark, docs, sf_dir), sf_dir)
    assert encoded.where(~F.col("decodes_back")).count() == 0
    assert encoded.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_empty_documents_pass_through(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert docs.count() == 0


def test_run_returns_encoded_documents(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).columns == ["doc_id", "source", "n_tokens", "token_ids", "decodes_back"]


def test_documents_without_an_id_of_their_own_stay(spark, small_dir):
    # Made-up texts; two pairs share an id, and the second text with id 5 is a near copy of the one with id 1.
    text = {name: " ".join(f"{name}{i}" for i in range(640)) for name in "abcde"}
    rows = [(1, text["a"]), (5, text["b"]), (5, text["a"] + " more"), (None, text["c"]), (None, text["d"]), (None, text["c"] + " more"), (7, text["e"]), (7, text["e"] + " more")]
    docs = spark.createDataFrame([(*r, "web") for r in rows], "doc_id long, text string, source string").repartition(3)
    left = corpus_pipeline.drop_near_copies(spark, docs, small_dir)
    kept = sorted((r.doc_id or 0, r.text[0]) for r in left.collect())
    assert kept == [(0, "c"), (0, "d"), (1, "a"), (5, "b"), (7, "e")]
    mixed = corpus_pipeline.mix(spark, left, small_dir)
    assert sorted((r.doc_id or 0, r.text[0]) for r in mixed.collect()) == kept
