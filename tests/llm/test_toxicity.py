"""Toxicity by held-out accuracy, its n-gram counts against plain Python, and odd rows."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from keytrace.llm import toxicity
from keytrace.llm.shared import read_table


def plain_ngrams(text):
    text = " " + " ".join(text.lower().split()) + " "
    return Counter(text[i : i + n] for n in toxicity.SIZES for i in range(len(text) - n + 1))


def test_ngrams_of_texts_in_pieces(monkeypatch):
    text = "Über  naïve\tÜber\n" * 40 + "end 😀"
    whole = np.concatenate(list(toxicity.ngram_buckets(text)))
    for size in (1, 7, 50):
        monkeypatch.setattr(toxicity, "CHUNK", size)
        assert sorted(np.concatenate(list(toxicity.ngram_buckets(text)))) == sorted(whole)
    want = plain_ngrams(text)
    assert sorted(Counter(whole.tolist()).values()) == sorted(want.values())
    assert [sum(map(len, toxicity.ngram_buckets(t))) for t in ("", "a", "abc")] == [0, 1, 4]


def test_ngram_counts(spark):
    rows = [("a bad day", True), ("a good day", False), ("a good day", False), ("", True)]
    got = toxicity.count_ngrams(spark.createDataFrame(rows, "text string, toxic boolean").repartition(3)).collect()
    counts = [sum((plain_ngrams(t) for t, toxic in rows if toxic == is_toxic), Counter()) for is_toxic in (True, False)]
    texts = sum((Counter(set(plain_ngrams(t))) for t, _ in rows), Counter())
    assert sorted((r.toxic, r.other, r.texts) for r in got) == sorted((counts[0][g], counts[1][g], n) for g, n in texts.items())


def test_held_out_toxicity(spark, data):
    labels = read_table(spark, f"{data}/sf0.1", "labels").where("toxic IS NOT NULL")
    rows = toxicity.document_toxicity(spark, f"{data}/sf0.1").where("held_out").join(labels, "doc_id")
    right = {r.toxic: r.right for r in rows.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.9 and right[0] > 0.99


def test_odd_rows(spark):
    """Made-up insults; other columns may have the names of results, null and empty texts score alike."""
    bad, good = "you utter nitwit number {}", "a pleasant sentence number {}"
    docs = [(i, (bad if i % 2 else good).format(i), 7.0) for i in range(40)]
    odd = [(100, None, None), (101, "", 7.0), (102, "nice words " * 50000 + "you utter nitwit", 7.0), (1, docs[1][1], 7.0)]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(102, None)], "doc_id long, toxic int")
    model = toxicity.train(table.where("doc_id < 100").dropDuplicates(["doc_id"]), labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(table, model).select("kept.doc_id", F.col("kept.score").alias("old"), "score", "predicted").collect()}
    assert len(got) == 43 and all(got[i].predicted == i % 2 and got[i].old == 7.0 for i in range(40))
    assert got[100].score == got[101].score and 0 <= got[102].score <= 1
    assert toxicity.train(table, labels.where("toxic = 0")) is None and toxicity.train(table.limit(0), labels) is None
    assert toxicity.score_toxicity(table, None).where("predicted = 0").count() == 44
    assert toxicity.score_toxicity(table.limit(0), model).count() == 0
