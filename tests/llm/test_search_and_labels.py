"""Search and URL rules against brute force, classifiers by held-out accuracy, licences by example."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytrace.llm import language_id, licenses, quality, top_k, url_rules
from keytrace.llm.shared import read_table
from tests.llm.reference import duck_sql
from tests.oracle import assert_same


def best(vectors, query, k):
    scores = [(-int(np.dot(v, vectors[query])), i) for i, v in vectors.items() if i != query and len(v) == len(vectors[query])]
    return [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]


def test_top_products(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 100)
    monkeypatch.setattr(top_k, "QUERY_ROWS", 10)
    monkeypatch.setattr(top_k, "LEAF_ROWS", 8)
    rng = random.Random(1)
    vectors = {i: [rng.randint(-3, 3) for _ in range(4)] for i in range(500)} | {i: [1, 1, 1, 1] for i in range(500, 700)} | {900: [5], 901: [7]}
    rows = [*vectors.items(), (902, None), (903, []), (None, [1, 1, 1, 1]), (5, vectors[5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries = [q for q in vectors if q % 20 == 0]
    got = sorted(tuple(r) for r in top_k.top_products(table, table.where("vec_id % 20 = 0"), 5).collect())
    assert got == sorted(x for q in queries for x in best(vectors, q, 5))
    assert top_k.top_products(table.limit(0), table.limit(0), 5).count() == 0


def test_queries_skip_far_cells(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 50)
    searched = []
    searches = top_k._searches
    monkeypatch.setattr(top_k, "_searches", lambda *a: searched.append((searches(*a), a[2])) or searched[-1][0])
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(20, 16))
    middles *= 1000 / np.sqrt((middles**2).sum(1))[:, None]
    vectors = {i: (middles[i % 20] + rng.normal(size=16) * 10).astype(int).tolist() for i in range(2000)}
    table = spark.createDataFrame([*vectors.items()], "vec_id long, vector array<long>")
    got = sorted(tuple(r) for r in top_k.top_products(table, table.where("vec_id % 10 = 0"), 3).collect())
    assert got == sorted(x for q in range(0, 2000, 10) for x in best(vectors, q, 3))
    pairs, shards = searched[0]
    assert pairs.count() < 0.3 * 200 * shards.groupBy().sum("shards").first()[0]


def test_nearest_embeddings(spark, data):
    rows = read_table(spark, f"{data}/odd", "embeddings").collect()
    usable = {r.vec_id: np.floor(np.array(r.embedding, float) * 256).astype(int) for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()}
    got = sorted(tuple(r) for r in top_k.nearest_embeddings(spark, f"{data}/odd").collect())
    assert got == sorted(x for q in usable if q % 50 == 0 for x in best(usable, q, 5))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_judged_pages_match_sql(spark, data, folder):
    assert_same(url_rules.judged_pages(spark, f"{data}/{folder}"), duck_sql(f"{data}/{folder}", url_rules.JUDGED_PAGES_SQL))


def test_rule_precedence(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("a.net", "/x/", "allow"), ("a.net", "/x/y", "block"), ("b.net", "", "allow"), (None, "/", "block")], "host string, path string, verdict string"
    )
    want = {
        "http://net/": ("net/", "block"), "http://A.net/x/1": ("a.net/x/", "allow"), "s://c.a.net/x/yz?q": ("a.net/x/y", "block"), "http://xa.net/x/1": ("net/", "block"),
        "http://b.net": ("b.net", "allow"), "http://c.net": (None, "allow"), "net/": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "http://" + "a." * 3000 + "net/" + "/" * 3000: ("net/", "block"),
    }
    pages = spark.createDataFrame([(u, "old") for u in want] * 2, "url string, rule string")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(want) and all((r.rule, r.verdict) == want[r.url] for r in rows)
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow' AND rule IS NULL").count() == len(rows)


def test_language_of_held_out_documents(spark, data):
    docs = read_table(spark, f"{data}/sf0.01", "documents").select("doc_id", "lang")
    found = language_id.document_languages(spark, f"{data}/sf0.01").join(docs, "doc_id").where("held_out").toPandas()
    assert len(found) > 200 and (found.lang == found.lang_pred).mean() > 0.97 and found.score.between(0, 1).all()


def test_language_of_odd_texts(spark):
    network = language_id.train_on([("the cat and the dog", "en"), ("der hund und die katze", "de")])
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the cat " * 40000), (None, "die katze")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(texts, network).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", None: "de"}
    assert {r.lang_pred for r in language_id.identify(texts, None).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data):
    labels = read_table(spark, f"{data}/sf0.1", "labels")
    found = quality.document_quality(spark, f"{data}/sf0.1").join(labels, "doc_id").where("held_out").toPandas()
    assert len(found) > 500 and (found.quality == found.predicted).mean() > 0.97


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert quality.train(docs, spark.createDataFrame([], "doc_id long, quality int")) is None
    assert [r.predicted for r in quality.score_quality(docs, None).collect()] == [1, 1]


def test_licences_are_inherited(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = {
        "a/LICENSE": mit, "a/b/c/x.txt": "text\nmore text", "a/b/COPYING": gpl, "a/y.txt": "some\n" + gpl + "\nmore", "z.txt": None, "d/notes.txt": mit, "d/e.txt": "", "a/b/license_free.txt": "we license nothing",
    }
    rows = licenses.scan_licences(spark.createDataFrame([*files.items(), (None, "x")], "path string, text string")).collect()
    assert {r.path: (r.license, r.licensed_by) for r in rows} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.txt": ("GPL-3.0", "a/b/COPYING"), "a/b/COPYING": ("GPL-3.0", "a/b/COPYING"), "a/y.txt": ("GPL-3.0", "a/y.txt"),
        "z.txt": (None, None), "d/notes.txt": ("MIT", "d/notes.txt"), "d/e.txt": (None, None), "a/b/license_free.txt": ("GPL-3.0", "a/b/COPYING"), None: (None, None),
    }


def test_licence_texts_and_headers():
    texts = dict(licenses.licence_texts())
    templates = licenses.Templates([*licenses.NOTICES, *texts.items()], 1000, {w: 500 for w in "a and in is mit of the to under".split()})
    for name, text in texts.items():  # the holders are made up for the test
        found, score = templates.best("Copyright (c) 2024 Acme Ltd.\n" + text + "\nint main() { return 0; }" * 50)
        assert (found, score > 0.9) == (name, True)
    assert templates.best(texts["MIT"].split("\n", 1)[1])[0] == "MIT"
    for header, name in {
        "Copyright 2024 Acme Ltd. Released under the MIT License.": "MIT", "The MIT License (MIT)": "MIT", "GNU GENERAL PUBLIC LICENSE": "GPL",
        "# under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.": "GPL-3.0",
        "x = 1\nAll rights reserved.": "All rights reserved", "the license came mit der Post": None, "all rights are reserved": None, "": None,
    }.items():
        assert templates.best(header)[0] == name


def test_excerpts_do_not_depend_on_how_the_rows_are_dealt_out(spark):
    rows = [(f"text number {i % 70} of some length", "ab"[i % 2]) for i in range(200)] + [(None, "a"), ("123", "b"), ("unlabelled", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    few, many = (language_id.labelled_excerpts(docs.repartition(n), excerpts=9).collect() for n in (1, 13))
    assert few == many
    order = {r["text"]: r["h"] for r in docs.select("text", F.xxhash64("text").alias("h")).collect()}
    for label in "ab":
        of_label = sorted({t for t, own in rows[:200] if own == label}, key=lambda t: (order[t], t))
        assert [r["text"] for r in few if r["label"] == label] == of_label[:9]


def test_closest_passage_weighs_terms_by_their_number():
    rng = random.Random(4)
    template = "a b b c d d d e"
    templates = licenses.Templates([("x", template)], 50, {"a": 40, "b": 10, "d": 3})
    vector = lambda words: {w: (1 + math.log(n)) * math.sqrt(templates.weight.get(w, templates.rarest)) for w, n in Counter(words).items()}
    cosine = lambda u, v: sum(x * v.get(w, 0) for w, x in u.items()) / math.sqrt(sum(x * x for x in u.values()) * sum(x * x for x in v.values()))
    _, own, _, _, length, total, _ = templates.texts[0]
    for _ in range(50):
        words = rng.choices("abbcdddexyz", k=40)
        windows = [words[max(0, i - length + 1) : i + 1] for i in range(len(words))]
        want = max(cosine(vector(w), vector(template.split())) for w in windows)
        assert abs(templates.closest_passage(words, own, length, total)[0] - want) < 1e-9


def test_only_pages_inherit(spark, tmp_path):
    # texts and urls are made up for the test
    docs = [(1, "Released under the MIT License.", "web"), (2, "no notice here", "web"), (3, None, None)]
    pages = [(1, "http://a.org/license.html", "<p>Licensed under <b>CC BY 4.0</b></p>"), (2, "https://A.org/x/y/z?q", "<p>text</p>"), (3, "http://b.org/x", "<p>text</p>"), (4, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = licenses.document_licences(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.license for r in rows if r.doc_id} == {1: "MIT", 2: None, 3: None}
    licence = ("CC-BY-4.0", "a.org/license.html")
    assert {r.page_id: (r.license, r.licensed_by) for r in rows if r.page_id} == {1: licence, 2: licence, 3: (None, None), 4: (None, None)}


def test_features_of_long_texts(monkeypatch):
    """However a text is cut for reading, its features are those of the whole."""
    rng = random.Random(6)
    texts = ["", " ", "one", "a a\n\na a\n", "x" * 50] + ["".join(rng.choices("ab \n\tC1.é", k=200)) for _ in range(20)]
    whole = [quality.text_features(t.encode()) for t in texts]
    for size in (1, 3, 64):
        monkeypatch.setattr(quality, "CHUNK", size)
        assert [quality.text_features(t.encode()) for t in texts] == whole
    words, lines = texts[9].encode().split(), [x for x in texts[9].encode().split(b"\n") if x]
    assert whole[9][7] == pytest.approx(math.sqrt(1 - len(set(words)) / len(words))) and whole[9][8] == pytest.approx(math.sqrt(1 - len(set(lines)) / len(lines)))
