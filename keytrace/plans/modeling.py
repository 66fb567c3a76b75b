"""Model training, evaluation, tuning and prediction jobs.

The input of every model is the full session feature preset (``plans.presets``),
fitted on the training sessions only, so held-out and test sessions never shape the
encoders, vocabularies or scalers they are described by. Sessions are split into
training and held-out parts by a hash of the id.
"""

from __future__ import annotations

import itertools
import json
import math
import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytrace.operators import features as fb
from keytrace.operators import models as md
from keytrace.operators import transforms as tr
from keytrace.operators.bagged import BaggedElasticNet, KernelRegressor
from keytrace.operators.boosting import BoostedTrees, Member
from keytrace.operators.scan import order_extent
from keytrace.plans.presets import FittedFeaturizer, SessionFeaturizer, block_features, preset_blocks
from keytrace.plans.profiles import labels
from keytrace.sources import sinks
from keytrace.sources.cleaning import clean_events
from keytrace.sources.lineage import checkpointed
from keytrace.sources.tables import test_logs, train_logs
from keytrace.sources.trials import TrialLedger, fingerprint

# Settings of the scoring model, in training and in its evaluation.
BAGS, RATE, DEPTH, ROUNDS = 100, 0.01, 3, 300


# --------------------------------------------------------------------------- inputs


def _labelled_logs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The clean events of sessions with a clean label, and these labels.

    Every fit passes over the events several times, so they are kept.
    """
    lab = labels(spark, base)
    clean = clean_events(train_logs(spark, base).join(lab.select("id"), "id", "left_semi"))
    return clean.drop("down_time", "up_time").cache(), lab


def featurize(logs: DataFrame, lab: DataFrame, fit_ids: DataFrame | None = None,
              blocks: DataFrame | None = None) -> tuple[DataFrame, list[str], FittedFeaturizer]:
    """Fit the preset on the sessions of ``fit_ids`` (all labelled sessions by default) and
    describe every labelled session; returns (id, features..., label) and the columns.

    ``blocks`` may pass the label-free block features of ``logs`` when several fits share them.
    """
    fit_lab = lab if fit_ids is None else lab.join(fit_ids, "id", "left_semi")
    # label-free block features of every session, computed once and shared by fit and transform
    if blocks is None:
        blocks = checkpointed(block_features(logs)).cache()
    fitted, raw = SessionFeaturizer().fit_raw(fit_lab, blocks)
    # stored, so that the many small jobs of a model don't plan and send out the feature stages again
    table = checkpointed(fitted.scaled(raw).join(lab.withColumnRenamed("score", "label"), "id")).cache()
    raw.unpersist()
    return table, fitted.columns, fitted


def _each_fold(spark: SparkSession, base: str, fold: Column, folds: int | list[int], work: Callable, among: Column | None = None) -> list:
    """The results of ``work(f, training, held_out, columns)`` for each of the folds, all up to a number or those given.

    Features are fitted anew for each fold, on the sessions ``among`` all that lie in the others.
    Block features carry no label, so one pass over the logs serves every fold. The folds run side
    by side, since most of their time goes into planning many small jobs.
    """
    logs, lab = _labelled_logs(spark, base)
    blocks = checkpointed(block_features(logs)).cache()
    among = F.lit(True) if among is None else among

    def one(f: int):
        others = among & (fold != f)
        table, cols, _ = featurize(logs, lab, lab.where(others).select("id"), blocks)
        return work(f, table.where(others), table.where(among & (fold == f)), cols)

    folds = list(range(folds)) if isinstance(folds, int) else folds
    with ThreadPoolExecutor(len(folds)) as pool:
        return list(pool.map(one, folds))


def _split_table(spark: SparkSession, base: str, train_fraction: float = 0.8, seed: int = 7):
    logs, lab = _labelled_logs(spark, base)
    train_ids = lab.where(md.hash_fraction("id", seed) < train_fraction).select("id")
    table, cols, fitted = featurize(logs, lab, train_ids)
    h = md.hash_fraction("id", seed)
    return table.where(h < train_fraction), table.where(h >= train_fraction), cols


def _rmse(prediction: Column) -> Column:
    return F.sqrt(F.avg((F.col("label") - prediction) ** 2))


def _scored(pred: DataFrame) -> DataFrame:
    return pred.select("id", F.col("label").alias("score"), F.col("prediction").cast("double").alias("prediction"))


# --------------------------------------------------------------------------- single models


def random_forest(spark: SparkSession, base: str) -> DataFrame:
    """100-tree forest (all features per split, deep trees) on all labelled sessions; in-sample predictions."""
    logs, lab = _labelled_logs(spark, base)
    table, cols, _ = featurize(logs, lab)
    model = md.random_forest(100).fit(table, cols)
    return _scored(model.predict(table))


def boosted_trees(spark: SparkSession, base: str, rate: float = 0.01, depth: int = 3, rounds: int = 300) -> DataFrame:
    """Gradient-boosted trees (full-size settings) on 80% of sessions; held-out predictions."""
    train, hold, cols = _split_table(spark, base)
    return _scored(BoostedTrees([Member(rate=rate, depth=depth, rounds=rounds)]).fit(train, cols).predict(hold))


def _sampled_boosters(n_bags: int, rounds: int) -> BoostedTrees:
    """Boosted trees, each on 40% of the sessions and 60% of the features."""
    return BoostedTrees([Member(seed=23_000 + i, share=0.4, rounds=rounds) for i in range(n_bags)], column_share=0.6)


def bagging_ensemble(spark: SparkSession, base: str, n_bags: int = 50, rounds: int = 100) -> DataFrame:
    """Mean of boosted-tree models, each on 40% of training sessions and 60% of features."""
    train, hold, cols = _split_table(spark, base)
    pred = _sampled_boosters(n_bags, rounds).fit(train, cols).predict(hold)
    return _scored(pred).withColumn("n_bags", F.lit(n_bags).cast("int"))


def bag_member_errors(spark: SparkSession, base: str, n_bags: int = 50, rounds: int = 100) -> DataFrame:
    """Held-out RMSE of each member of ``bagging_ensemble`` next to that of their mean, to show what averaging gains."""
    train, hold, cols = _split_table(spark, base)
    bag = _sampled_boosters(n_bags, rounds).fit(train, cols)
    pred = bag.member_predictions(bag.predict(hold).select("label", "prediction", *cols))
    each = pred.select("label", "prediction", F.posexplode("predictions").alias("member", "own"))
    errors = each.groupBy((F.col("member") + 1).alias("member")).agg(
        F.count("*").alias("n_sessions"), _rmse(F.col("own")).alias("rmse"), _rmse(F.col("prediction")).alias("ensemble_rmse"))
    # the same sessions in another order may differ in the last digit
    return errors.withColumn("ensemble_rmse", F.round("ensemble_rmse", 12))


def shuffled_errors(model: BoostedTrees, hold: DataFrame, blocks: dict[str, list[str]], repeats: int, seed: int = 7) -> DataFrame:
    """The model's error on ``hold``, and its mean error with the columns of one block dealt anew among the sessions."""
    # places 0, 1, ... in a random order, numbered within parts of bounded size
    h, n = md.hash_fraction("id", seed + 1), hold.count()
    hold = hold.withColumn("part", F.floor(h * (n // 100_000 + 1)))
    sizes = {r.part: r["count"] for r in hold.groupBy("part").count().collect()}
    before = dict(zip(sorted(sizes), itertools.accumulate((sizes[p] for p in sorted(sizes)), initial=0)))
    offset = F.element_at(F.create_map(*[F.lit(x) for pair in (before or {0: 0}).items() for x in pair]), F.col("part"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(h, "id")) - 1 + offset
    hold = hold.withColumn("place", place.cast("long")).drop("part")

    # the session at place p gets the values of that at p * step + shift, a different one for each place
    rng = random.Random(seed)
    steps = [i for i in (rng.randrange(1, max(n, 2)) for _ in range(1000)) if math.gcd(i, n) == 1] or [1]
    deals = [("", 0, 1, 0)] + [(b, r, rng.choice(steps), rng.randrange(max(n, 1))) for b in blocks for r in range(repeats)]
    deal = F.explode(F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(("block", "repeat", "step", "shift"), d)]) for d in deals]))
    values = [c for columns in blocks.values() for c in columns]
    own = hold.select("label", "place", F.struct(*values).alias("own"), deal.alias("d")).withColumn("from", (F.col("place") * F.col("d.step") + F.col("d.shift")) % n)
    pairs = own.join(hold.select(F.col("place").alias("from"), F.struct(*values).alias("other")), "from")
    dealt = pairs.select("label", "d.block", "d.repeat", *[
        F.when(F.col("d.block") == b, F.col(f"other.{c}")).otherwise(F.col(f"own.{c}")).alias(c) for b, columns in blocks.items() for c in columns])
    # the same sessions in another order may differ in the last digit
    errors = model.predict(dealt).groupBy("block", "repeat").agg(F.round(_rmse(F.col("prediction")), 12).alias("rmse"))
    found = {r.block: r.rmse for r in errors.groupBy("block").agg(F.round(F.avg("rmse"), 12).alias("rmse")).collect()}
    rows = [(b, found.get(""), found.get(b)) for b in blocks]
    ranked = hold.sparkSession.createDataFrame(rows, "block string, rmse double, shuffled_rmse double")
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("shuffled_rmse"), "block")).cast("int"))


def feature_importance(spark: SparkSession, base: str, n_bags: int = 50, rounds: int = 100, repeats: int = 10) -> DataFrame:
    """How much the held-out error of ``bagging_ensemble`` grows once a feature block tells nothing, to decide which to keep."""
    train, hold, cols = _split_table(spark, base)
    sizes = {side: sum(c.startswith(f"{side}_") for c in cols) for side in ("down", "up")}
    blocks = preset_blocks([""] * sizes["down"], [""] * sizes["up"])
    return shuffled_errors(_sampled_boosters(n_bags, rounds).fit(train, cols), hold, blocks, repeats)


def elastic_net(spark: SparkSession, base: str, alpha: float = 0.1, l1_ratio: float = 0.5) -> DataFrame:
    """L1 + L2 penalised regression of score on cursor, word-count and activity-time features."""
    lab = labels(spark, base)
    # the features of the three feature queries, which use all rows of the log
    logs = train_logs(spark, base).join(lab.select("id"), "id", "left_semi")
    blocks = [fb.cursor_block(), fb.word_count_block(), fb.activity_time_block()]
    t = fb.session_features(logs, blocks).join(lab.withColumnRenamed("score", "label"), "id")
    cols = [c for c in t.columns if c not in ("id", "label")]
    means = t.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    t = t.select("id", "label", *[F.coalesce(F.col(c).cast("double"), F.lit(means[c] or 0.0)).alias(c) for c in cols]).cache()
    sd = t.agg(F.stddev_pop("label")).first()[0] or 1.0
    m = md.elastic_net(alpha, l1_ratio, sd).fit(t, cols).model
    rows = [("intercept", float(m.intercept))] + [(c, float(v)) for c, v in zip(cols, m.coefficients)]
    return spark.createDataFrame(rows, "term string, coef double")


def kernel_regression(spark: SparkSession, base: str, C: float = 10000.0, epsilon: float = 1e-4) -> DataFrame:
    """Epsilon-insensitive RBF-kernel regression on 80% of sessions."""
    train, hold, cols = _split_table(spark, base)
    return _scored(KernelRegressor(C, epsilon).fit(train, cols).predict(hold))


def mlp_regression(spark: SparkSession, base: str) -> DataFrame:
    """ReLU network 24-24-10 trained with Adam on 70% of sessions; predictions for the other 30%."""
    train, hold, cols = _split_table(spark, base, train_fraction=0.7, seed=29)
    # a feature with one value only teaches nothing: its weights would stay as they were drawn
    spread = train.agg(*[(F.min(c) < F.max(c)).alias(c) for c in cols]).first()
    cols = [c for c in cols if spread[c]]
    std = tr.scale_columns(tr.fit_scale(train, cols), with_mean=True)
    tr_s = train.select("id", "label", *[std[c].alias(c) for c in cols])
    ho_s = hold.select("id", "label", *[std[c].alias(c) for c in cols])
    model = md.MLPRegressor().fit(tr_s, cols)
    return _scored(model.predict(ho_s))


# --------------------------------------------------------------------------- ensembles


# Sessions drawn with replacement for each member of the voting ensemble.
VOTING_ROWS = 800


def _voting_members(n_bags: int) -> dict:
    return {
        "p_svr": KernelRegressor(1000.0, 1e-3, n_bags, VOTING_ROWS, seed=31),
        "p_forest": md.random_forest(100),
        "p_enet": BaggedElasticNet(0.1, 0.5, n_bags, VOTING_ROWS, seed=37),
    }


def voting_ensemble(spark: SparkSession, base: str, n_bags: int = 60) -> DataFrame:
    """Plain mean of bagged kernel regression, a random forest and bagged elastic net."""
    train, out, cols = _split_table(spark, base)
    for name, model in _voting_members(n_bags).items():
        out = md.add_prediction(model.fit(train, cols), out, name)
    return out.select(
        "id", F.col("label").alias("score"), "p_svr", "p_forest", "p_enet",
        ((F.col("p_svr") + F.col("p_forest") + F.col("p_enet")) / 3).alias("prediction"),
    )


def _stack_boosters(n_bags: int, rounds: int, seed: int) -> BoostedTrees:
    return BoostedTrees([Member(seed * 1000 + i, replacement=True, rate=0.3, depth=6, rounds=rounds) for i in range(n_bags)], rows=100)


def _stack_bases(n_bags: int, rounds: int):
    return [
        ("b_gbt", lambda: _stack_boosters(n_bags, rounds, 41)),
        ("b_svr", lambda: KernelRegressor(1000.0, 1e-3, n_bags, 100, seed=43)),
        ("b_forest", lambda: md.random_forest(100)),
    ]


def _meta_features(preds: DataFrame, names: list[str], knots=None, scale=None):
    """Spline-expand and standardise base predictions (knots and scale fitted when not given)."""
    knots = knots or tr.fit_splines(preds, names)
    cols = {}
    for n in names:
        for j, b in enumerate(tr.spline_columns(n, knots[n])):
            cols[f"{n}_s{j}"] = F.coalesce(b, F.lit(0.0))
    expanded = preds.select("id", "label", *[v.alias(k) for k, v in cols.items()])
    scale = scale or tr.fit_scale(expanded, list(cols))
    std = tr.scale_columns(scale, with_mean=True)
    return expanded.select("id", "label", *[std[c].alias(c) for c in cols]), list(cols), knots, scale


def _predict_bases(models, df: DataFrame) -> DataFrame:
    out = df
    for name, m in models:
        out = md.add_prediction(m, out, name)
    return out.select("id", "label", *[name for name, _ in models])


def stacking_in_sample(spark: SparkSession, base: str, n_bags: int = 30, rounds: int = 100) -> DataFrame:
    """Bases fitted on the training part; a bagged boosted meta-model on their in-sample predictions."""
    train, hold, cols = _split_table(spark, base)
    bases = [(n, make().fit(train, cols)) for n, make in _stack_bases(n_bags, rounds)]
    names = [n for n, _ in bases]
    meta_in, meta_cols, knots, scale = _meta_features(_predict_bases(bases, train), names)
    meta = _stack_boosters(n_bags, rounds, 47).fit(meta_in, meta_cols)
    hold_meta, _, _, _ = _meta_features(_predict_bases(bases, hold), names, knots, scale)
    return _scored(meta.predict(hold_meta))


def stacking_out_of_fold(spark: SparkSession, base: str, n_bags: int = 30, folds: int = 5, rounds: int = 100) -> DataFrame:
    """Meta-model trained on five-fold out-of-fold base predictions; bases refitted on all training rows.

    The features are fitted anew for each fold too, so no prediction rests on its session's label.
    """
    training = md.hash_fraction("id", 7) < 0.8

    def predict_fold(f: int, others: DataFrame, fold: DataFrame, cols: list[str]) -> DataFrame:
        return _predict_bases([(n, make().fit(others, cols)) for n, make in _stack_bases(n_bags, rounds)], fold)

    oof = reduce(DataFrame.unionByName, _each_fold(spark, base, md.fold_column(folds, 53), folds, predict_fold, training))
    names = [n for n, _ in _stack_bases(n_bags, rounds)]
    meta_in, meta_cols, knots, scale = _meta_features(oof.cache(), names)
    meta = _stack_boosters(n_bags, rounds, 59).fit(meta_in, meta_cols)
    train, hold, cols = _split_table(spark, base)
    refit = [(n, make().fit(train, cols)) for n, make in _stack_bases(n_bags, rounds)]
    hold_meta, _, _, _ = _meta_features(_predict_bases(refit, hold), names, knots, scale)
    return _scored(meta.predict(hold_meta))


# --------------------------------------------------------------------------- evaluation


def stand_in_predictions(lab: DataFrame) -> DataFrame:
    """score + ((id as hexadecimal) mod 201 - 100) / 100, or + 0 for non-hexadecimal ids."""
    is_hex = F.col("id").rlike("^[0-9a-fA-F]+$") & (F.length("id") <= 15)
    num = F.conv(F.col("id"), 16, 10).cast("long")
    e = F.when(is_hex, (F.pmod(num, F.lit(201)) - 100) / 100.0).otherwise(F.lit(0.0))
    return lab.select("id", "score", (F.col("score") + e).alias("prediction"))


def metrics(pred: DataFrame, label: str = "score", col: str = "prediction") -> DataFrame:
    """n, MSE, RMSE, R squared, and RMSE after snapping predictions to the score grid."""
    p = pred.where(F.col(col).isNotNull() & F.col(label).isNotNull())
    y, yhat = F.col(label), F.col(col)
    snapped = tr.snap_to_grid(yhat)
    r = p.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((y - yhat) ** 2).alias("mse"),
        F.sum((y - yhat) ** 2).alias("rss"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("tss"),
        F.sqrt(F.avg((y - snapped) ** 2)).alias("snapped_rmse"),
    )
    return r.select(
        "n", "mse", F.sqrt("mse").alias("rmse"),
        F.when(F.col("tss") > 0, 1 - F.col("rss") / F.col("tss")).alias("r2"), "snapped_rmse",
    )


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Error metrics of stand-in predictions derived from the clean labels."""
    return metrics(stand_in_predictions(labels(spark, base)))


def _fit_score_model(table: DataFrame, cols: list[str], n_bags: int, rate: float, depth: int, rounds: int):
    pt = tr.fit_power_transform(table, "label")
    t = table.withColumn("label", pt.forward(F.col("label")))
    members = [Member(61_000 + i, share=0.8, replacement=True, rate=rate, depth=depth, rounds=rounds) for i in range(n_bags)]
    return pt, BoostedTrees(members).fit(t, cols)


def _predict_score(pt: tr.PowerTransform, bag: BoostedTrees, table: DataFrame) -> DataFrame:
    return bag.predict(table).withColumn("prediction", pt.inverse(F.col("prediction")))


def out_of_fold_predictions(spark: SparkSession, base: str, k: int, n_bags: int, rounds: int) -> DataFrame:
    """(id, fold, label, prediction) of the scoring model, fitted each time without the session's fold.

    Encoders, scaler, label transform and model are all refitted for each fold.
    """

    def predict_fold(f: int, others: DataFrame, fold: DataFrame, cols: list[str]) -> DataFrame:
        pt, bag = _fit_score_model(others, cols, n_bags, RATE, DEPTH, rounds)
        return _predict_score(pt, bag, fold).select("id", F.lit(f).alias("fold"), "label", "prediction")

    return reduce(DataFrame.unionByName, _each_fold(spark, base, md.fold_column(k, 67), k, predict_fold))


def cross_validated_rmse(spark: SparkSession, base: str, k: int = 5, n_bags: int = BAGS, rounds: int = ROUNDS) -> DataFrame:
    """RMSE of the scoring model on each fold, and their mean and deviation as fold -1."""
    pred = out_of_fold_predictions(spark, base, k, n_bags, rounds)
    found = {r["fold"]: r for r in pred.groupBy("fold").agg(F.count("*").alias("n"), _rmse(F.col("prediction")).alias("rmse")).collect()}
    rows = [(f, found[f]["n"], found[f]["rmse"], None) if f in found else (f, 0, None, None) for f in range(k)]
    vals = [r[2] for r in rows if r[2] is not None]
    mean = sum(vals) / len(vals) if vals else None
    sd = (sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)) ** 0.5 if len(vals) > 1 else None
    rows.append((-1, sum(r[1] for r in rows), mean, sd))
    return spark.createDataFrame(rows, "fold int, n_sessions long, rmse double, rmse_sd double")


def compare_models(spark: SparkSession, base: str, k: int = 5, n_bags: int = 60, boosters: int = 50, rounds: int = 100) -> DataFrame:
    """The candidate models by their RMSE on the same ``k`` folds, to choose the one to submit."""
    names = ("kernel", "forest", "elastic")

    def errors_of(f: int, others: DataFrame, fold: DataFrame, cols: list[str]) -> list:
        models = dict(zip(names, _voting_members(n_bags).values())) | {"boosting": _sampled_boosters(boosters, rounds)}
        for name, model in models.items():
            fold = md.add_prediction(model.fit(others, cols), fold, name)
        fold = fold.withColumn("vote", sum(F.col(n) for n in names) / len(names))
        each = F.explode(F.array(*[F.struct(F.lit(n).alias("model"), F.col(n).alias("own")) for n in (*models, "vote")]))
        errors = fold.select("label", each.alias("m")).groupBy("m.model")
        return errors.agg(F.count("*").alias("n"), _rmse(F.col("m.own")).alias("rmse")).collect()

    rows = [(r.model, r.n, r.rmse) for part in _each_fold(spark, base, md.fold_column(k, 67), k, errors_of) for r in part]
    found = spark.createDataFrame(rows, "model string, n long, rmse double").groupBy("model").agg(
        F.sum("n").alias("n_sessions"), F.avg("rmse").alias("mean_rmse"), F.stddev_samp("rmse").alias("sd_rmse"))
    return found.withColumn("rank", F.row_number().over(Window.orderBy("mean_rmse", "model")).cast("int"))


def error_by_score(spark: SparkSession, base: str, k: int = 5, n_bags: int = BAGS, rounds: int = ROUNDS) -> DataFrame:
    """For each essay score, how far and in which direction the scoring model errs on sessions it has not seen."""
    pred = out_of_fold_predictions(spark, base, k, n_bags, rounds)
    return pred.groupBy(F.col("label").alias("score")).agg(
        F.count("*").alias("n_sessions"), F.avg("prediction").alias("mean_prediction"),
        _rmse(F.col("prediction")).alias("rmse"), _rmse(tr.snap_to_grid(F.col("prediction"))).alias("snapped_rmse"),
    )


# Boosted-tree settings to search.
GRID = dict(depth=[3, 5, 7], rate=[0.1, 0.01, 0.001], subsample=[0.5, 0.7, 1.0], min_gain=[0.0, 0.001, 0.01, 0.1, 1.0])


def tune_boosted_trees(spark: SparkSession, base: str, grid: dict | None = None, rounds: int = 100, k: int = 5, ledger: TrialLedger | None = None) -> DataFrame:
    """Every combination of boosted-tree settings, ranked by its mean squared error over ``k`` folds.

    The features are fitted anew for each fold, without its sessions. Trials that are in the
    ``ledger`` aren't run again.
    """
    grid = grid or GRID
    ledger = ledger or TrialLedger(spark)
    settings = [dict(zip(grid, values)) for values in itertools.product(*grid.values())]
    members = [Member(rounds=rounds, **s) for s in settings]

    def run_missing(f: int, others: DataFrame, fold: DataFrame, cols: list[str]) -> None:
        # every setting is a member of one model, so all are fitted and judged together
        missing = ledger.missing(f, members)
        pred = BoostedTrees(missing).fit(others, cols).member_predictions(fold)
        each = pred.select("label", F.posexplode("predictions").alias("setting", "own"))
        errors = each.groupBy("setting").agg(F.avg((F.col("label") - F.col("own")) ** 2).alias("mse")).collect()
        ledger.add(f, {missing[e.setting]: e.mse for e in errors})

    open_folds = [f for f in range(k) if ledger.missing(f, members)]
    if open_folds:
        _each_fold(spark, base, md.fold_column(k, 71), open_folds, run_missing)
    found = [ledger.of(m, k) for m in members]
    rows = [(s["depth"], s["rate"], s["subsample"], s["min_gain"], rounds, sum(e) / len(e) if e else None) for s, e in zip(settings, found)]
    res = spark.createDataFrame(rows, "max_depth int, learning_rate double, subsample double, min_gain double, rounds int, mean_mse double")
    return res.withColumn("rank", F.rank().over(Window.orderBy(F.asc_nulls_last("mean_mse"))).cast("int")).orderBy("rank")


def _training_data(spark: SparkSession, base: str) -> str:
    """What a saved model or search was made from: it serves only the same rows."""
    return fingerprint(train_logs(spark, base), labels(spark, base))


def _search_dir(spark: SparkSession) -> str:
    return f"{sinks.output_root(spark)}/tuning"


def write_tuning_results(spark: SparkSession, base: str, grid: dict | None = None, rounds: int = 100, k: int = 5) -> DataFrame:
    """Run the search, publish the ranked results (Parquet and CSV), and save the best model with its feature stages.

    Each fold's trials are stored once they are done, so a search that was stopped only runs what is missing.
    """
    root, data = _search_dir(spark), _training_data(spark, base)
    ledger = TrialLedger(spark, f"{root}/trials", f"{data} in {k} folds")
    results = sinks.publish_parquet(tune_boosted_trees(spark, base, grid, rounds, k, ledger), f"{root}/results")
    name = results.rsplit("/", 1)[1]
    ranked = spark.read.parquet(results).orderBy("rank", "max_depth", "learning_rate", "subsample", "min_gain")
    ranked.coalesce(1).write.option("header", True).csv(f"{root}/results_csv/{name}")
    best = ranked.first().asDict()
    table, cols, fitted = featurize(*_labelled_logs(spark, base))
    chosen = Member(rate=best["learning_rate"], depth=best["max_depth"], rounds=best["rounds"], subsample=best["subsample"], min_gain=best["min_gain"])
    model = sinks.publish_parquet(BoostedTrees([chosen]).fit(table, cols).to_table(spark), f"{root}/model")
    saved = {"data": data, "model": model, "features": fitted.to_json(), "settings": best}
    # written last: a partly saved search is never loaded
    sinks.publish_parquet(spark.createDataFrame([(json.dumps(saved),)], "manifest string"), f"{root}/manifest")
    return ranked


def _saved(spark: SparkSession, folder: str, base: str) -> dict | None:
    """The newest manifest in ``folder`` if its model was trained on the rows that are in ``base`` now."""
    if sinks.latest_version(spark, folder) is None:
        return None
    manifest = json.loads(sinks.read_published(spark, folder).first()["manifest"])
    return manifest if manifest.get("data") == _training_data(spark, base) else None


def reuse_tuned_model(spark: SparkSession, base: str) -> DataFrame:
    """Scores predicted by the best model of the saved search, which runs only if none is saved for these tables.

    Publishes the error metrics of the predictions too.
    """
    folder = f"{_search_dir(spark)}/manifest"
    if _saved(spark, folder, base) is None:
        write_tuning_results(spark, base)
    saved = _saved(spark, folder, base)
    model = BoostedTrees.from_table(spark.read.parquet(saved["model"]))
    logs, lab = _labelled_logs(spark, base)
    table = FittedFeaturizer.from_json(saved["features"]).transform(logs).join(lab, "id")
    pred = model.predict(table).select("id", "score", "prediction")
    sinks.publish_parquet(metrics(pred), f"{_search_dir(spark)}/report")
    settings = {c: F.lit(saved["settings"][c]) for c in ("max_depth", "learning_rate", "subsample", "min_gain")}
    return pred.withColumns(settings)


# --------------------------------------------------------------------------- train, save, predict


def _model_dir(spark: SparkSession) -> str:
    return f"{sinks.output_root(spark)}/score_model"


def save_score_model(spark: SparkSession, base: str, fitted: FittedFeaturizer, pt: tr.PowerTransform, bag: BoostedTrees) -> str:
    root = _model_dir(spark)
    stamp = sinks.publish_parquet(spark.createDataFrame([(fitted.to_json(),)], "state string"), f"{root}/featurizer")
    trees = sinks.publish_parquet(bag.to_table(spark), f"{root}/trees")
    manifest = json.dumps({"data": _training_data(spark, base), "featurizer": stamp, "power": pt.to_dict(), "trees": trees})
    # the manifest is written last: a partly saved model is never loaded
    return sinks.publish_parquet(spark.createDataFrame([(manifest,)], "manifest string"), f"{root}/manifest")


def load_score_model(spark: SparkSession, base: str):
    """The newest scoring model if it was trained on the tables in ``base``, else None."""
    m = _saved(spark, f"{_model_dir(spark)}/manifest", base)
    if m is None:
        return None
    fitted = FittedFeaturizer.from_json(spark.read.parquet(m["featurizer"]).first()["state"])
    pt = tr.PowerTransform(**m["power"])
    return fitted, pt, BoostedTrees.from_table(spark.read.parquet(m["trees"]))


def train_score_model(spark: SparkSession, base: str, n_bags: int = BAGS, rate: float = RATE, depth: int = DEPTH,
                      rounds: int = ROUNDS) -> DataFrame:
    """Fit features and a bagged boosted-tree scorer on labelled sessions; save them and the in-sample RMSE and R squared."""
    logs, lab = _labelled_logs(spark, base)
    table, cols, fitted = featurize(logs, lab)
    pt, bag = _fit_score_model(table, cols, n_bags, rate, depth, rounds)
    save_score_model(spark, base, fitted, pt, bag)
    pred = _predict_score(pt, bag, table)
    sinks.publish_parquet(metrics(pred, "label"), f"{_model_dir(spark)}/report")
    return pred.select(
        "id", F.col("label").alias("score"), "prediction", tr.snap_to_grid(F.col("prediction")).alias("snapped")
    )


def predict_test_scores(spark: SparkSession, base: str) -> DataFrame:
    """Apply the saved feature stages and model to the clean test logs; write id,score as CSV."""
    model = load_score_model(spark, base)
    if model is None:
        train_score_model(spark, base)
        model = load_score_model(spark, base)
    fitted, pt, bag = model
    table = fitted.transform(clean_events(test_logs(spark, base)).cache())
    pred = bag.predict(table).select("id", pt.inverse(F.col("prediction")).alias("score"))
    version = sinks.write_predictions_csv(pred, f"{sinks.output_root(spark)}/predictions")
    return spark.read.option("header", True).option("inferSchema", False).csv(version).select(
        "id", F.col("score").cast("double")
    )


# --------------------------------------------------------------------------- stored features


def _raw_feature_table(logs: DataFrame, span: tuple[int, int]) -> DataFrame:
    blocks = [
        fb.cursor_block(), fb.word_count_block(), fb.volume_block(), fb.text_flags_block(), fb.single_q_block(),
        fb.char_count_block(), fb.word_length_block(), fb.key_flags_block(), fb.action_time_ratios_block(),
        fb.action_time_bins_block(), fb.activity_counts_block(), fb.activity_time_block(), fb.event_combo_block(),
        fb.event_count_block(),
    ]
    return fb.session_features(logs, blocks, span=span)


def store_and_reload_features(spark: SparkSession, base: str, mode: str = "compute") -> DataFrame:
    """Compute the session feature table once and store it (``compute``), reuse it (``load``), or
    compute without storing (``dry``). Returns (id, n_events, n_columns)."""
    path = f"{sinks.output_root(spark)}/session_features"
    if mode == "load":
        table = sinks.read_published(spark, path)
    else:
        logs = train_logs(spark, base)
        # the range of the raw log is cheap to read and includes that of the clean one
        table = _raw_feature_table(clean_events(logs), order_extent(logs)[:2])
        if mode == "compute":
            table = spark.read.parquet(sinks.publish_parquet(table, path))
    n_cols = len([c for c in table.columns if c not in ("id", "n_events")])
    return table.select("id", "n_events", F.lit(n_cols).cast("int").alias("n_columns"))


REGRESSION_METRICS_SQL = """
WITH lab AS (SELECT id, max(score) AS score FROM train_scores
      WHERE id IS NOT NULL AND score IN (SELECT score FROM score_grid)
      GROUP BY id HAVING count(DISTINCT score) = 1),
p AS (SELECT score, score + CASE WHEN regexp_full_match(id, '[0-9a-fA-F]+') AND length(id) <= 15
      THEN ((CAST(('0x' || id) AS BIGINT) % 201) - 100) / 100.0 ELSE 0 END AS prediction FROM lab),
s AS (SELECT *, least(6.0, greatest(0.5, ceil(prediction * 2 - 0.5) / 2)) AS snapped FROM p)
SELECT count(*) AS n, avg(pow(score - prediction, 2)) AS mse, sqrt(avg(pow(score - prediction, 2))) AS rmse,
       CASE WHEN var_pop(score) > 0 THEN 1 - sum(pow(score - prediction, 2)) / (var_pop(score) * count(*)) END AS r2,
       sqrt(avg(pow(score - snapped, 2))) AS snapped_rmse
FROM s
"""
