"""The corpus pipeline's stages, on made-up documents and on the smallest tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keytrace.llm.shared import read_table

RESULTS = ["score", "predicted", "kept", "group_size", "keep_id", "component_id", "fingerprint", "n_removed", "n_bytes", "kept_text", "document", "others"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_named_like_results(spark, data, name, stage):
    docs = read_table(spark, f"{data}/sf0.001", "documents").where("doc_id < 60")
    extra = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in RESULTS})
    got = stage(spark, extra, f"{data}/sf0.001")
    assert got.columns == extra.columns
    assert sorted(got.select(*docs.columns).collect()) == sorted(stage(spark, docs, f"{data}/sf0.001").collect())
    assert got.where(" OR ".join(f"`{c}` != concat('{c}', doc_id)" for c in RESULTS)).count() == 0 < got.count()


def test_copies_and_shared_passages_go(spark, data):
    words = [f"word{i}" for i in range(900)]
    passage = " ".join(words[:60])
    texts = {1: " ".join([passage, *words[:90:-9]]), 2: " ".join(words[100:300]), 3: "  ".join(words[100:300]), 4: " ".join([*words[90::-1], passage]), 5: " ".join(words[300:880]), 6: " ".join(words[300:879]) + " changed", 7: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    base = f"{data}/sf0.001"
    once = corpus_pipeline.drop_copies(spark, docs, base)
    assert sorted(r.doc_id for r in once.collect()) == [1, 2, 4, 5, 6, 7]
    apart = corpus_pipeline.drop_near_copies(spark, once, base)
    assert sorted(r.doc_id for r in apart.collect()) == [1, 2, 4, 5, 7]
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, apart, base).collect()}
    assert left[2] == texts[2] and left[5] == texts[5] and left[1].split() == words[:90:-9] and left[4].split() == words[90::-1]


def test_run(spark, data):
    rows = corpus_pipeline.run(spark, f"{data}/sf0.001")
    full = rows.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.where(f"n > {corpus_pipeline.SEQUENCE_TOKENS} OR n != end").count() == 0 < rows.count()
