"""Models, ensembles and evaluation: brute-force checks on small built rows, and
end-to-end runs of the training jobs on the smallest log folders."""

import inspect
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from keytrace.operators import models as md
from keytrace.operators.boosting import BoostedTrees
from keytrace.plans import modeling
from keytrace.sources import sinks


def _rmse(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    return float(np.sqrt(np.mean((a - b) ** 2)))


def test_metrics_match_brute_force(spark):
    rows = [("a", 1.0, 1.5), ("b", 2.0, 2.25), ("c", 3.5, 3.0), ("d", 6.0, None), ("e", 4.0, 4.75)]
    got = modeling.metrics(spark.createDataFrame(rows, "id string, score double, prediction double")).first()
    kept = [(y, p) for _, y, p in rows if p is not None]
    y = np.array([k[0] for k in kept])
    p = np.array([k[1] for k in kept])
    mse = float(np.mean((y - p) ** 2))
    snapped = np.clip(np.ceil(p * 2 - 0.5) / 2, 0.5, 6.0)
    assert got["n"] == 4
    assert got["mse"] == pytest.approx(mse)
    assert got["rmse"] == pytest.approx(math.sqrt(mse))
    assert got["r2"] == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2))
    assert got["snapped_rmse"] == pytest.approx(_rmse(y, snapped))


def test_r2_is_null_for_constant_labels(spark):
    df = spark.createDataFrame([("a", 2.0, 2.5), ("b", 2.0, 1.0)], "id string, score double, prediction double")
    assert modeling.metrics(df).first()["r2"] is None


def _enet_objective(X, y, b0, b, alpha, ratio):
    r = y - b0 - X @ b
    return 0.5 * np.mean(r**2) + alpha * ratio * np.abs(b).sum() + 0.5 * alpha * (1 - ratio) * (b @ b)


def _coordinate_descent(X, y, alpha, ratio, sweeps=20000):
    n, d = X.shape
    b, b0 = np.zeros(d), y.mean()
    for _ in range(sweeps):
        old = b.copy()
        for j in range(d):
            r = y - b0 - X @ b + X[:, j] * b[j]
            rho = X[:, j] @ r / n
            z = X[:, j] @ X[:, j] / n + alpha * (1 - ratio)
            b[j] = np.sign(rho) * max(abs(rho) - alpha * ratio, 0.0) / z
        b0 = np.mean(y - X @ b)
        if np.max(np.abs(b - old)) < 1e-13:
            break
    return b0, b


def test_elastic_net_reaches_the_minimum(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(60, 3)) * [1.0, 4.0, 0.5] + [0.0, 2.0, -1.0]
    y = 1.5 + X @ np.array([0.8, -0.3, 0.05]) + rng.normal(scale=0.4, size=60)
    rows = [(f"s{i}", float(y[i]), *map(float, X[i])) for i in range(60)]
    df = spark.createDataFrame(rows, "id string, label double, x0 double, x1 double, x2 double")
    sd = float(np.std(y))
    m = md.elastic_net(0.1, 0.5, sd).fit(df, ["x0", "x1", "x2"]).model
    got = _enet_objective(X, y, m.intercept, np.array(m.coefficients), 0.1, 0.5)
    b0, b = _coordinate_descent(X, y, 0.1, 0.5)
    best = _enet_objective(X, y, b0, b, 0.1, 0.5)
    assert got <= best * (1 + 1e-6)


def _nonlinear_rows(spark, n=400, seed=11):
    # made-up data with a smooth non-linear signal
    rng = np.random.default_rng(seed)
    X = rng.uniform(-3, 3, size=(n, 2))
    y = np.sin(X[:, 0]) * 2 + 0.5 * X[:, 1] ** 2 + 0.05 * rng.normal(size=n)
    rows = [(f"s{i}", float(y[i]), float(X[i, 0]), float(X[i, 1])) for i in range(n)]
    return spark.createDataFrame(rows, "id string, label double, x0 double, x1 double").repartition(4), y


def test_split_and_folds_are_deterministic_and_complete(spark):
    df = spark.createDataFrame([(f"{i:08x}",) for i in range(500)], "id string")
    a, b = md.split_by_id(df, 0.8, 7)
    assert a.count() + b.count() == 500
    assert a.join(b, "id").count() == 0
    folds = df.select("id", md.fold_column(5, 3).alias("f"))
    assert sorted(r[0] for r in folds.select("f").distinct().collect()) == [0, 1, 2, 3, 4]
    assert folds.collect() == df.select("id", md.fold_column(5, 3).alias("f")).collect()


def test_boosted_trees_beat_the_training_mean(spark, medium):
    pred = modeling.boosted_trees(spark, medium, rate=0.1, depth=3, rounds=20).toPandas()
    train, _, _ = modeling._split_table(spark, medium)
    mean = train.agg(F.avg("label")).first()[0]
    assert len(pred) > 0
    assert _rmse(pred["score"], pred["prediction"]) < _rmse(pred["score"], np.full(len(pred), mean))


def test_voting_prediction_is_the_plain_mean(spark, small):
    pred = modeling.voting_ensemble(spark, small, n_bags=2).toPandas()
    assert len(pred) > 0
    mean = (pred["p_svr"] + pred["p_forest"] + pred["p_enet"]) / 3
    assert np.allclose(pred["prediction"], mean, atol=1e-9)


def test_cross_validation_folds_cover_every_labelled_session(spark, small):
    out = modeling.cross_validated_rmse(spark, small, k=5, n_bags=1, rounds=3).toPandas()
    folds = out[out["fold"] >= 0]
    n_labelled = modeling.featurize(*modeling._labelled_logs(spark, small))[0].count()
    assert sorted(folds["fold"]) == [0, 1, 2, 3, 4]
    assert int(folds["n_sessions"].sum()) == n_labelled
    summary = out[out["fold"] == -1].iloc[0]
    vals = folds["rmse"].dropna()
    assert summary["rmse"] == pytest.approx(vals.mean())
    assert folds["rmse_sd"].isna().all()


def test_train_save_load_and_predict(spark, small):
    trained = modeling.train_score_model(spark, small, n_bags=2, rounds=5).toPandas()
    assert set(trained["snapped"]) <= {x / 2 for x in range(1, 13)}
    pred = modeling.predict_test_scores(spark, small).toPandas()
    test_ids = {r[0] for r in spark.read.parquet(f"{small}/test_logs.parquet").select("id").distinct().collect()}
    assert set(pred["id"]) <= test_ids and len(pred) > 0
    assert np.isfinite(pred["score"]).all()


def test_stored_features_reload_row_for_row(spark, small):
    computed = modeling.store_and_reload_features(spark, small, mode="compute")
    loaded = modeling.store_and_reload_features(spark, small, mode="load")
    assert sorted(computed.collect()) == sorted(loaded.collect())
    assert computed.select("n_columns").distinct().count() == 1


def test_training_does_not_depend_on_partitions(spark, monkeypatch):
    make = lambda: md.MLPRegressor(layers=(8,), epochs=30)
    df, _ = _nonlinear_rows(spark)
    one = make().fit(df, ["x0", "x1"]).predict(df).select("id", "prediction").toPandas().set_index("id")
    monkeypatch.setattr(md, "ROWS_PER_PARTITION", 50)
    eight = make().fit(df, ["x0", "x1"]).predict(df).select("id", "prediction").toPandas().set_index("id")
    assert np.allclose(one["prediction"], eight["prediction"].loc[one.index], atol=1e-8)


def test_saved_search_is_reused(spark, small):
    grid = dict(depth=[2], rate=[0.1, 0.2], subsample=[1.0], min_gain=[0.0, 0.01])
    ranked = modeling.write_tuning_results(spark, small, grid, rounds=3, k=2).toPandas()
    assert len(ranked) == 4 and ranked["mean_mse"].is_monotonic_increasing
    results = sinks.read_published(spark, f"{sinks.output_root(spark)}/tuning/results")
    assert results.count() == 4
    pred = modeling.reuse_tuned_model(spark, small).toPandas()
    assert pred["learning_rate"].unique().tolist() == [ranked["learning_rate"][0]]
    assert _rmse(pred["score"], pred["prediction"]) < _rmse(pred["score"], np.full(len(pred), pred["score"].mean()))


def test_shuffled_blocks_err_more_if_they_matter(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 3))
    rows = [(f"s{i}", float(a + 0.2 * b), float(a), float(b), 1.0) for i, (a, b, _) in enumerate(x)]
    table = spark.createDataFrame(rows, "id string, label double, a double, b double, same double")
    model = BoostedTrees([modeling.Member(rounds=30)]).fit(table, ["a", "b", "same"])
    blocks = {"weak": ["b"], "constant": ["same"], "strong": ["a"], "absent": []}
    out = {r.block: r for r in modeling.shuffled_errors(model, table, blocks, 3).collect()}
    rmse = _rmse(*zip(*model.predict(table).select("label", "prediction").collect()))
    assert all(r.rmse == pytest.approx(rmse) for r in out.values())
    assert out["constant"].shuffled_rmse == out["absent"].shuffled_rmse == out["weak"].rmse
    assert [b for b, r in sorted(out.items(), key=lambda o: o[1].rank)] == ["strong", "weak", "absent", "constant"]
    # values from independent sessions: the error's variance is twice that of the shuffled part
    assert out["strong"].shuffled_rmse == pytest.approx(np.sqrt(2) * x[:, 0].std(), rel=0.15)


def test_importance_uses_the_ensemble_error(spark, small):
    out = modeling.feature_importance(spark, small, n_bags=2, rounds=3, repeats=2).toPandas()
    pred = modeling.bagging_ensemble(spark, small, n_bags=2, rounds=3).toPandas()
    assert len(out) == 10 and out["rmse"].to_numpy() == pytest.approx(_rmse(pred["score"], pred["prediction"]))


def test_bag_members_err_more_than_their_mean(spark, small):
    out = modeling.bag_member_errors(spark, small, n_bags=3, rounds=3).toPandas()
    assert sorted(out["member"]) == [1, 2, 3]
    assert out["ensemble_rmse"][0] <= out["rmse"].mean() + 1e-12


def test_errors_by_score_cover_every_session(spark, small):
    out = modeling.error_by_score(spark, small, k=2, n_bags=1, rounds=3).toPandas()
    n_labelled = modeling.featurize(*modeling._labelled_logs(spark, small))[0].count()
    assert int(out["n_sessions"].sum()) == n_labelled
    assert (out["rmse"] >= (out["mean_prediction"] - out["score"]).abs() - 1e-9).all()


def test_evaluation_judges_the_model_that_is_trained():
    default = lambda job, name: inspect.signature(job).parameters[name].default
    for job in (modeling.train_score_model, modeling.cross_validated_rmse, modeling.error_by_score):
        assert (default(job, "n_bags"), default(job, "rounds")) == (100, 300)
    assert len(list(itertools.product(*modeling.GRID.values()))) == 135


def _kernel_problem(df):
    rows = df.toPandas()
    X, y = rows[["x0", "x1"]].to_numpy(), rows["label"].to_numpy()
    X = (X - X.mean(0)) / X.std(0)
    return np.exp(-((X[:, None] - X) ** 2).sum(2) / 2), y


def test_models_are_compared_on_the_same_sessions(spark, small):
    out = modeling.compare_models(spark, small, k=2, n_bags=3, boosters=2, rounds=5).toPandas().set_index("model")
    assert sorted(out.index) == ["boosting", "elastic", "forest", "kernel", "vote"] and sorted(out["rank"]) == [1, 2, 3, 4, 5]
    assert out["n_sessions"].nunique() == 1
    assert out["mean_rmse"]["vote"] <= out["mean_rmse"][["kernel", "forest", "elastic"]].mean() + 1e-9
