"""Text quality by positive-unlabelled learning.

Good documents are known, bad ones are not: the rest of the web is a mixture. If a share
``prior`` of it is good, the risk on the bad documents is that on the mixture minus ``prior``
times that on the good ones. The estimate is unbiased but could fall below zero, which no
real risk can; where it does, the model is fitting noise and takes a step back instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from keytrace.llm.bpe import small_batches
from keytrace.llm.shared import held_out, read_table

SAMPLE_ROWS = 6000
THRESHOLD = 0.7
HIDDEN = 24
CHUNK = 1 << 20
MARKS = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]


def text_features(text: bytes) -> list[float]:
    """Shares of character classes and repeats over the whole text, read piece by piece.

    The last word and line of a piece are carried over to the next, so the pieces leave no trace.
    """
    counts, words, letters, repeats, lines = np.zeros(256, np.int64), 0, 0, 0, 0
    distinct, distinct_lines = set(), set()
    word, line, before = b"", b"", None
    for at in range(0, len(text), CHUNK):
        part, last = text[at : at + CHUNK], at + CHUNK >= len(text)
        counts += np.bincount(np.frombuffer(part, np.uint8), minlength=256)
        found = (word + part).split()
        word = b"" if last or part[-1:].isspace() else found.pop()
        words += len(found)
        distinct.update(found)
        letters += sum(map(len, found))
        if found:
            repeats += sum(map(bytes.__eq__, found, found[1:])) + (before == found[0])
            before = found[-1]
        split = (line + part).split(b"\n")
        line = b"" if last else split.pop()
        split = [x for x in split if x]
        lines += len(split)
        distinct_lines.update(split)
    n, w = max(len(text), 1), max(words, 1)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    shares = [upper / n, lower / n, digits / n, counts[128:].sum() / n, counts[10] / n, counts[:32].sum() / n, repeats / w, 1 - len(distinct) / w, 1 - len(distinct_lines) / max(lines, 1)]
    return [*np.sqrt([*shares, *(counts[MARKS] / n)]).tolist(), np.log1p(len(text)), np.log1p(words), letters / w / 10, float(not words)]


FEATURES = len(text_features(b""))


class Scorer:
    """A network with one hidden layer on standardised features."""

    def __init__(self, good: np.ndarray, mixture: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.01, decay: float = 1e-3, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.deviation = mixture.mean(0), mixture.std(0) + 1e-3
        self.first = rng.normal(0, 1 / np.sqrt(FEATURES), (FEATURES + 1, HIDDEN))
        self.second = rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN + 1)
        inputs = self._inputs(np.concatenate([good, mixture]))
        is_good = np.arange(len(inputs)) < len(good)
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (self.first, self.second)]
        for step in range(1, steps + 1):
            hidden, score = self._forward(inputs)
            chance = 1 / (1 + np.exp(-score))
            loss_as_bad = np.logaddexp(0, score)
            bad_risk = loss_as_bad[~is_good].mean() - prior * loss_as_bad[is_good].mean()
            # slopes of the logistic losses, weighted as in the risk
            on_bad = np.where(is_good, -prior / len(good), 1 / len(mixture)) * chance
            slope = -on_bad if bad_risk < 0 else on_bad + np.where(is_good, prior / len(good), 0) * (chance - 1)
            back = slope[:, None] * self.second[:-1] * (1 - hidden[:, :-1] ** 2)
            gradients = inputs.T @ back + decay * self.first, hidden.T @ slope + decay * self.second
            for weights, gradient, (mean, square) in zip((self.first, self.second), gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.mean) / self.deviation, -10, 10)
        return np.concatenate([scaled, np.ones((len(features), 1))], 1)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.concatenate([np.tanh(inputs @ self.first), np.ones((len(inputs), 1))], 1)
        return hidden, hidden @ self.second

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._forward(self._inputs(features))[1]))


def featurise(docs: DataFrame, text: str, keep: tuple[str, ...], scorer: Scorer | None = None) -> DataFrame:
    """The columns in ``keep`` plus the text's features, or its score if there is a scorer."""
    source = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = docs.select(*keep).schema.add(*(("score", "double") if scorer else ("features", ArrayType(DoubleType()))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            if not rows.num_rows:
                continue
            features = [text_features(t.encode()) for t in rows.column("_text").to_pylist()]
            value = pa.array(scorer.score(np.array(features))) if scorer else pa.array(features, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], value], names=schema.names)

    return source.mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Scorer | None:
    """Fit on at most ``sample_rows`` trusted good documents and as many of any kind.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (1: good). The share of good
    documents is estimated from the labels of ``docs``. None if no document is known to be good.
    """
    known = docs.select("doc_id").join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    if not prior:
        return None
    order = F.xxhash64("doc_id")
    trusted = known.where("quality = 1").select("doc_id").distinct().orderBy(order).limit(sample_rows)
    mixture = docs.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(sample_rows)
    chosen = trusted.withColumn("good", F.lit(True)).union(mixture.withColumn("good", F.lit(False)))
    rows = featurise(docs.join(F.broadcast(chosen), "doc_id"), "text", ("doc_id", "good")).orderBy("good", "doc_id").collect()
    parts = [np.array([r["features"] for r in rows if r["good"] == g]).reshape(-1, FEATURES) for g in (True, False)]
    return Scorer(*parts, min(prior, 0.99))


def score_quality(docs: DataFrame, scorer: Scorer | None, text: str = "text", keep: tuple[str, ...] = ("doc_id",), threshold: float = THRESHOLD) -> DataFrame:
    """The columns in ``keep`` plus score (0 to 1, higher: better) and predicted (1 from ``threshold`` on).

    These two take the place of kept columns of the same name. Null and empty texts are scored
    like other short ones, repeated rows alike, and an empty table gives an empty one. Without a scorer every score is 1,
    so that nothing is rejected for want of labels.
    """
    keep = tuple(c for c in keep if c not in ("score", "predicted"))
    scored = featurise(docs, text, keep, scorer) if scorer else docs.select(*keep, F.lit(1.0).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, learned from labels of documents that are not held out."""
    docs = read_table(spark, base, "documents").withColumn("held_out", held_out("doc_id"))
    scorer = train(docs.where("NOT held_out"), read_table(spark, base, "labels"))
    return score_quality(docs, scorer, keep=("doc_id", "held_out"))
