"""Regression models over session feature tables.

* The linear model is an MLlib estimator, and so is a forest on more sessions than a task can hold;
  other forests are in ``operators.forest``.
* ``MLPRegressor`` (ReLU network) is trained data-parallel: every optimisation step broadcasts the
  parameters, each task computes the gradient of its partition with numpy, executors add these up
  and the driver takes an Adam step.
* Boosted trees are in ``operators.boosting``; kernel and elastic-net ensembles in ``operators.bagged``.

All models take a DataFrame with ``id``, feature columns and (for fitting) ``label``,
and predict a ``prediction`` column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrace.operators.forest import RandomForest


def hash_fraction(id_col: str, seed: int) -> "F.Column":
    """A deterministic number in [0, 1) per id and seed."""
    return (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1_000_000)) / 1_000_000.0)


def split_by_id(df: DataFrame, train_fraction: float = 0.8, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Deterministic train / held-out split of sessions by a hash of the id."""
    h = hash_fraction("id", seed)
    return df.where(h < train_fraction), df.where(h >= train_fraction)


def fold_column(k: int, seed: int = 11) -> "F.Column":
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(k)).cast("int")


# Rows per partition of the cached, assembled input of an MLlib fit.
FIT_ROWS_PER_PARTITION = 100_000


def _assemble(df: DataFrame, cols: list[str]) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep").transform(df)


# --------------------------------------------------------------------------- MLlib models


@dataclass
class MLlibRegressor:
    """An MLlib regressor on a fixed list of feature columns."""

    kind: str
    params: dict = field(default_factory=dict)
    columns: list[str] = field(default_factory=list)
    model: object = None

    def _estimator(self):
        from pyspark.ml.regression import LinearRegression, RandomForestRegressor

        cls = {"forest": RandomForestRegressor, "linear": LinearRegression}[self.kind]
        return cls(featuresCol="features", labelCol="label", predictionCol="prediction", **self.params)

    def fit(self, df: DataFrame, columns: list[str]) -> "MLlibRegressor":
        self.columns = list(columns)
        # Tree learners pass over their input once per level and round: keep it assembled,
        # cached and in partitions sized by row count, so a small table is not a round of
        # near-empty tasks and a large one still spreads over the cluster.
        data = _assemble(df.select("id", "label", *columns), columns).select("features", "label")
        parts = max(1, math.ceil(data.count() / FIT_ROWS_PER_PARTITION))
        data = data.repartition(parts).cache()
        try:
            self.model = self._estimator().fit(data)
        finally:
            data.unpersist()
        return self

    def predict(self, df: DataFrame) -> DataFrame:
        out = self.model.transform(_assemble(df, self.columns))
        return out.drop("features")


def random_forest(trees: int = 100, depth: int = 30, seed: int = 1) -> RandomForest:
    """Trees grown fully: 30 levels are the most that MLlib allows."""
    spread = MLlibRegressor(
        "forest", dict(numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", bootstrap=True, seed=seed)
    )
    return RandomForest(trees, depth, seed, spread)


def elastic_net(alpha: float, l1_ratio: float, label_sd: float) -> MLlibRegressor:
    """(1/2n) RSS + alpha*l1_ratio*|b|_1 + (alpha/2)(1 - l1_ratio)|b|^2 with unscaled features.

    MLlib scales the label by its deviation internally, so the L2 part is rescaled to match.
    """
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio) * label_sd
    reg = l1 + l2
    return MLlibRegressor(
        "linear",
        dict(regParam=reg, elasticNetParam=(l1 / reg if reg > 0 else 0.0), standardization=False,
             maxIter=1000, tol=1e-12, solver="auto"),
    )


def _with_prediction(df: DataFrame):
    from pyspark.sql.types import DoubleType, StructField, StructType

    return StructType(list(df.schema.fields) + [StructField("prediction", DoubleType())])


# --------------------------------------------------------------------------- data-parallel training

# Rows per partition of the cached training data of the data-parallel optimisers.
ROWS_PER_PARTITION = 200_000


def adam_fit(df: DataFrame, columns: list[str], grad_fn, params: np.ndarray, steps: int, lr: float,
             extra_grad=None, local_steps: int = 10) -> np.ndarray:
    """Full-batch Adam on the mean loss of ``df``, the same however the rows are partitioned.

    For each step, tasks sum the gradient over their rows, executors add up the sums and the
    driver gets the total. Rows that fit in one partition need no exchange between steps, so
    their task takes ``local_steps`` of them at a time. ``grad_fn(params, X, y)`` returns the
    summed gradient followed by (loss, n); ``extra_grad(params, n)`` adds a penalty.
    """
    import pandas as pd
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    sc = df.sparkSession.sparkContext
    data = df.select(*columns, "label")
    parts = max(1, math.ceil(data.count() / ROWS_PER_PARTITION))
    data = data.repartition(parts).cache()
    k = len(params)
    state = np.concatenate([params, np.zeros(k), np.zeros(k)])

    def step(state, total, t, b1=0.9, b2=0.999, eps=1e-8):
        p, m, v = state[:k], state[k : 2 * k], state[2 * k :]
        n = max(total[-1], 1.0)
        g = total[:-2] / n
        if extra_grad is not None:
            g = g + extra_grad(p, n)
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        return np.concatenate([p - lr * (m / (1 - b1**t)) / (np.sqrt(v / (1 - b2**t)) + eps), m, v])

    t = 0
    try:
        while t < steps:
            run = min(local_steps, steps - t) if parts == 1 else 1
            bc = sc.broadcast((state, t, run))

            def part(batches, bc=bc):
                frames = list(batches)
                if not frames:
                    return
                st, t0, n_steps = bc.value
                X = np.concatenate([f[columns].to_numpy(dtype="float64") for f in frames])
                y = np.concatenate([f["label"].to_numpy(dtype="float64") for f in frames])
                if parts > 1:
                    yield pd.DataFrame({"s": [grad_fn(st[:k], X, y).tolist()]})
                    return
                for i in range(1, n_steps + 1):
                    st = step(st, grad_fn(st[:k], X, y), t0 + i)
                yield pd.DataFrame({"s": [st.tolist()]})

            sums = data.mapInPandas(part, "s array<double>").select(array_to_vector("s").alias("s"))
            total = sums.agg(Summarizer.sum(F.col("s")).alias("s")).first()["s"].toArray()
            bc.unpersist()
            state = total if parts == 1 else step(state, total, t + 1)
            t += run
    finally:
        data.unpersist()
    return state[:k]


@dataclass
class MLPRegressor:
    """ReLU network with a linear output, squared error, full-batch Adam."""

    layers: tuple[int, ...] = (24, 24, 10)
    epochs: int = 150
    lr: float = 0.01
    seed: int = 5
    weight_decay: float = 0.0
    columns: list[str] = field(default_factory=list)
    weights: list = field(default_factory=list)

    def _shapes(self, d):
        sizes = [d, *self.layers, 1]
        return [(sizes[i], sizes[i + 1]) for i in range(len(sizes) - 1)]

    @staticmethod
    def _unpack_fn():
        """Flat parameter vector -> [(W, c), ...], as a function shipped by value to the tasks."""

        def unpack(params, shapes):
            out, k = [], 0
            for a, b in shapes:
                W = params[k : k + a * b].reshape(a, b)
                k += a * b
                c = params[k : k + b]
                k += b
                out.append((W, c))
            return out

        return unpack

    def fit(self, df: DataFrame, columns: list[str]) -> "MLPRegressor":
        self.columns = list(columns)
        shapes = self._shapes(len(columns))
        rng = np.random.default_rng(self.seed)
        init = []
        for a, b in shapes:
            init += [rng.normal(0, math.sqrt(2.0 / a), size=a * b), np.zeros(b)]
        unpack = self._unpack_fn()

        def grad(params, X, y):
            layers = unpack(params, shapes)
            acts, pre = [X], []
            h = X
            for i, (W, c) in enumerate(layers):
                z = h @ W + c
                pre.append(z)
                h = np.maximum(z, 0) if i < len(layers) - 1 else z
                acts.append(h)
            r = acts[-1][:, 0] - y
            delta = (2 * r)[:, None]
            grads = []
            for i in range(len(layers) - 1, -1, -1):
                W, _ = layers[i]
                grads.append((acts[i].T @ delta, delta.sum(axis=0)))
                if i > 0:
                    delta = (delta @ W.T) * (pre[i - 1] > 0)
            flat = []
            for gW, gc in reversed(grads):
                flat += [gW.ravel(), gc]
            return np.concatenate(flat + [[float((r * r).sum()), float(len(y))]])

        decay = self.weight_decay

        def l2(params, n):
            return decay * params

        params = adam_fit(df, columns, grad, np.concatenate(init), self.epochs, self.lr, l2 if decay else None)
        self.weights = [(W.tolist(), c.tolist()) for W, c in unpack(params, shapes)]
        return self

    def predict(self, df: DataFrame) -> DataFrame:
        layers = [(np.asarray(W), np.asarray(c)) for W, c in self.weights]
        cols = self.columns

        def part(batches):
            for p in batches:
                h = p[cols].to_numpy(dtype="float64")
                for i, (W, c) in enumerate(layers):
                    h = h @ W + c
                    if i < len(layers) - 1:
                        h = np.maximum(h, 0)
                out = p.copy()
                out["prediction"] = h[:, 0]
                yield out

        return df.mapInPandas(part, _with_prediction(df))


def add_prediction(model, df: DataFrame, name: str) -> DataFrame:
    """``df`` with the model's prediction appended as column ``name`` (rows unchanged)."""
    return model.predict(df.drop("prediction")).withColumnRenamed("prediction", name)


def rmse(df: DataFrame, label: str = "score", pred: str = "prediction") -> float:
    r = df.agg(F.sqrt(F.avg((F.col(label) - F.col(pred)) ** 2)).alias("r")).first()["r"]
    return float(r) if r is not None else float("nan")
