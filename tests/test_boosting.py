"""Boosted trees against splits found by trying all of them, and over one block against many."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytrace.operators import boosting
from keytrace.operators.boosting import BoostedTrees, Member


def sessions(spark, n=300, seed=1):
    """Made-up sessions with a signal in a and b; c repeats few values, d is noise."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    x[:, 2] = rng.integers(0, 3, n)
    y = np.round(2 * (x[:, 0] > 0.3) + x[:, 1] * x[:, 2] + rng.normal(0, 0.1, n), 2)
    rows = [(f"s{i}", float(label), *map(float, v)) for i, (label, v) in enumerate(zip(y, x))]
    return spark.createDataFrame(rows, "id string, label double, a double, b double, c double, d double"), x, y


def best_by_trial(bins, residuals):
    """(gain, feature, cut) of the best split, by trying every one."""
    best = (0.0, None, None)
    fit = lambda r: r.sum() ** 2 / (len(r) + boosting.SHRINK)
    for f in range(bins.shape[1]):
        for cut in range(boosting.BINS - 1):
            left = bins[:, f] <= cut
            if left.any() and not left.all():
                gain = (fit(residuals[left]) + fit(residuals[~left]) - fit(residuals)) / 2
                if gain > best[0] + 1e-6:
                    best = gain, f, cut
    return best


def test_splits_are_the_best_ones(spark):
    df, x, y = sessions(spark, 120)
    model = BoostedTrees([Member(rounds=3, depth=2, rate=0.5)]).fit(df, ["a", "b", "c", "d"])
    bins = np.stack([np.searchsorted(c, v) for c, v in zip(model.cuts, x.T)], 1)
    scores, trees = np.full(len(y), model.start), model.trees[0]
    for tree in range(3):
        node = np.zeros(len(y), int)
        for level in range(2):
            for n in set(node):
                rows = node == n
                _, feature, cut = best_by_trial(bins[rows], (y - scores)[rows])
                at = 2**level - 1 + n
                assert (trees.feature[tree, at], trees.cut[tree, at]) == (feature, cut)
            at = node + 2**level - 1
            node = 2 * node + (bins[np.arange(len(y)), trees.feature[tree, at]] > trees.cut[tree, at])
        for leaf in set(node):
            want = 0.5 * (y - scores)[node == leaf].sum() / ((node == leaf).sum() + boosting.SHRINK)
            assert trees.value[tree, leaf] == pytest.approx(want, abs=1e-5)
        scores = scores + trees.value[tree, node]
    got = {r.id: r.prediction for r in model.predict(df).collect()}
    assert [got[f"s{i}"] for i in range(len(y))] == pytest.approx(scores.tolist())


MEMBERS = [
    Member(seed=1, rounds=7, depth=3, share=0.8, replacement=True), Member(seed=2, rounds=4, depth=2, share=0.5, subsample=0.7),
    Member(seed=3, rounds=7, depth=4, min_gain=0.5, columns=(0, 2)),
]


def test_many_blocks_give_the_same_trees(spark, monkeypatch):
    df, _, _ = sessions(spark)
    alone = BoostedTrees(MEMBERS, 0.75).fit(df.coalesce(1), ["a", "b", "c", "d"])
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 40)
    monkeypatch.setattr(boosting, "STORE_ROUNDS", 3)
    monkeypatch.setattr(boosting, "CHUNK", 2)
    spread = BoostedTrees(MEMBERS, 0.75).fit(df.repartition(5), ["a", "b", "c", "d"])
    for one, other in zip(alone.trees, spread.trees):
        assert (one.feature == other.feature).all() and (one.cut == other.cut).all() and np.allclose(one.value, other.value, atol=1e-12)


def test_joint_tables_hold_the_sums_of_each_feature():
    rng = np.random.default_rng(4)
    bins = np.stack([rng.integers(0, n, 500) for n in (2, 32, 1, 3, 20, 2, 5)], 1).astype(np.uint8)
    weights, rows, slots = rng.integers(-9, 9, (2, 400)).astype(float), rng.permutation(500)[:400], rng.integers(0, 3, 400)
    want = np.zeros((3, 7, boosting.BINS, 2))
    for w, row, slot in zip(weights.T, rows, slots):
        want[slot, np.arange(7), bins[row]] += w
    for pairs in (False, True):
        tables = boosting.JointTables(bins, pairs)
        assert (tables.sums(list(weights), rows, slots, 3) == want).all() and len(tables.codes) < 7


def test_tens_of_thousands_of_sessions_need_no_exchange_for_each_level(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_grow_together", None)
    df = spark.range(40_000).select(F.col("id").cast("string"), (F.col("id") % 7).cast("double").alias("label"), (F.col("id") % 7 > 3).cast("int").alias("a"))
    model = BoostedTrees([Member(rounds=2, rate=1.0)]).fit(df, ["a"])
    assert model.predict(df).where("abs(prediction - if(a = 1, 5, 1.5)) > 0.01").count() == 0


def test_predictions_are_the_mean_of_members_and_survive_storage(spark):
    df, _, _ = sessions(spark)
    model = BoostedTrees([replace(m, rounds=60) for m in MEMBERS]).fit(df, ["a", "b", "c", "d"])
    odd = df.withColumn("b", F.when(F.col("id") != "s1", F.col("b"))).withColumn("prediction", F.lit("old"))
    rows = BoostedTrees.from_table(model.to_table(spark)).predict(model.member_predictions(odd)).collect()
    assert len(rows) == 300 and all(r.prediction == pytest.approx(np.mean(r.predictions)) for r in rows)
    labels = np.array([r.label for r in rows])
    error = np.mean((labels - np.array([r.prediction for r in rows])) ** 2)
    assert error < 0.5 * labels.var()
    assert "MapInArrow" in model.predict(df)._jdf.queryExecution().toString() and model.predict(df)._jdf.queryExecution().toString().count("MapInArrow") <= 4


def test_draws():
    keys = np.random.default_rng(5).integers(-(2**63), 2**63 - 1, 20000)
    for share in (0.8, 6.0, 40.0):
        times = boosting.draws(keys, 3, share, True)
        assert times.mean() == pytest.approx(share, rel=0.03) and times.var() == pytest.approx(share, rel=0.05)
    assert boosting.draws(keys, 3, 0.4, False).mean() == pytest.approx(0.4, abs=0.02)
    assert abs(np.corrcoef(boosting.chance(keys, 1), boosting.chance(keys, 2))[0, 1]) < 0.03


def test_without_sessions(spark):
    df, _, _ = sessions(spark, 10)
    model = BoostedTrees([Member(rounds=2)]).fit(df.limit(0), ["a", "b"])
    assert {r.prediction for r in model.predict(df).collect()} == {0.0}
