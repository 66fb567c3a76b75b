"""Clusters and codes of vectors against plain computations in numpy."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from keytrace.llm import clustering, vector_codes
from keytrace.llm.shared import read_table


def plain_means(vectors, centroids, rounds):
    """K-means with all distances computed, rounded down; returns codes, squared distances and centroids."""
    centroids = centroids.copy()
    for last in [False] * rounds + [True]:
        distance = ((vectors[:, None] - centroids) ** 2).sum(2)
        found = distance.argmin(1)
        if last:
            return found, distance.min(1), centroids
        for i in range(len(centroids)):
            if (found == i).any():
                centroids[i] = vectors[found == i].sum(0) // (found == i).sum()


def usable(rows, length=None):
    return [r for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and length in (None, len(r.embedding))]


def clumped(seed, n, length, spread=4):
    """Made-up vectors around a few points, many of them equal."""
    rng = np.random.default_rng(seed)
    return rng.integers(-40, 40, (12, length))[rng.integers(0, 12, n)] + rng.integers(-spread, spread, (n, length))


ODD_ROWS = [(9001, None, 1), (9002, [], 1), (9003, [None] * 5, 1), (9004, [1, 2], 1)]


@pytest.mark.parametrize("spread", [1, 30])
def test_cluster(spark, monkeypatch, spread):
    monkeypatch.setattr(clustering, "SHARD_ROWS", 100)
    vectors = clumped(1, 900, 5, spread)
    starts = [*vectors[:9].tolist(), [10**6] * 5, vectors[0].tolist()]  # one that attracts nothing, one that repeats
    table = spark.createDataFrame([(i, v.tolist(), i % 7) for i, v in enumerate(vectors)] + ODD_ROWS, "id int, vector array<int>, cluster int")
    rows, centroids, inertia = clustering.cluster(table, starts, 4)
    found, distance, want = plain_means(vectors, np.array(starts), 4)
    got = sorted(rows.select("kept.id", "cluster", "distance", "kept.cluster").collect())
    assert got == [(i, c, d, i % 7) for i, (c, d) in enumerate(zip(found, distance))]
    assert (centroids == want).all() and inertia.tolist() == [distance[found == i].sum() for i in range(11)]


def test_cluster_of_nothing(spark):
    table = spark.createDataFrame([], "id int, vector array<int>")
    assert clustering.cluster(table, [], 3)[0].count() == 0
    assert clustering.cluster(table, [[1, 2]], 3)[1].tolist() == [[1, 2]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embedding_clusters(spark, data, folder):
    rows = usable(read_table(spark, f"{data}/{folder}", "embeddings").collect(), 64)
    vectors = np.floor(np.array([r.embedding for r in rows], float) * 256).astype(int)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"2:{rows[i].vec_id}".encode()).hexdigest())
    found, distance, centroids = plain_means(vectors, vectors[order[:40]], 5)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = sorted((r.vec_id, c, d, distance[found == c].sum(), distance.sum(), digests[c]) for r, c, d in zip(rows, found, distance))
    assert sorted(tuple(r) for r in clustering.embedding_clusters(spark, f"{data}/{folder}").collect()) == want


def plain_codes(vectors, entries, parts, rounds):
    pieces = np.split(vectors, parts, 1)
    results = [plain_means(piece, piece[:entries], rounds) for piece in pieces]
    return np.stack([r[0] for r in results], 1), sum(r[1] for r in results), np.stack([r[2] for r in results])


def test_compress(spark):
    vectors = clumped(2, 800, 6)
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(i, v, "x") for i, v, _ in ODD_ROWS], "id int, vector array<int>, code string")
    rows, books = vector_codes.compress(table, vectors[:7].tolist(), 3, 5)
    codes, error, want = plain_codes(vectors, 7, 3, 5)
    got = sorted((r.id, bytes(r.code), r.error) for r in rows.select("kept.id", "code", "error").collect())
    assert got == [(i, bytes(c.tolist()), e) for i, (c, e) in enumerate(zip(codes, error))] and (books == want).all()
    assert vector_codes.compress(table.limit(0), [], 3, 5)[0].count() == 0


def test_bounds_save_comparisons():
    """Bounds never change a code, and after the first rounds few parts are compared with all entries."""
    vectors = clumped(3, 3000, 8).reshape(-1, 2, 4)
    book = vectors[:12].transpose(1, 0, 2)
    history, state, scans = [], np.zeros((len(vectors), 5, 2)), []
    for _ in range(8):
        history.append(book)
        state, scanned = vector_codes.assign(vectors, state, history)
        scans.append(scanned)
        codes, book = state[:, vector_codes.CODE].astype(int), book.copy()
        for part in range(2):
            distance = ((vectors[:, part, None] - history[-1][part]) ** 2).sum(2)
            assert (codes[:, part] == distance.argmin(1)).all()
            for i in set(codes[:, part]):
                book[part, i] = vectors[codes[:, part] == i, part].mean(0) // 1
    assert scans[0] == vectors.shape[0] * 2 and scans[-1] < scans[0] / 4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embedding_codes(spark, data, folder):
    rows = sorted(usable(read_table(spark, f"{data}/{folder}", "embeddings").collect()), key=lambda r: r.vec_id)
    vectors = np.floor(np.array([r.embedding for r in rows], float) * 4096).astype(int)
    codes, error, books = plain_codes(vectors, 16, 8, 6)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = defaultdict(int)
    for r, e in zip(rows, error):
        by_label[r.label] += e
    want = [(r.vec_id, bytes(c.tolist()).hex(), e, by_label[r.label], digest) for r, c, e in zip(rows, codes, error)]
    assert sorted(tuple(r) for r in vector_codes.embedding_codes(spark, f"{data}/{folder}").collect()) == want
