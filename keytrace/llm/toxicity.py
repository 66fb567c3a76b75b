"""Toxic texts by a linear classifier on character n-grams.

An n-gram's value is how often it occurs for the text's length, times its naive Bayes log-count
ratio: the logarithm of how much more common it is in toxic training texts than in others. The
ratios already tell the classes apart by themselves; logistic regression then weighs them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrace.llm.bpe import small_batches
from keytrace.llm.shared import read_table

SIZES = (3, 5, 7)  # characters of an n-gram
BUCKETS = 1 << 20
NGRAMS = 8192
SAMPLE_ROWS = 3000
LEAST_TEXTS = 5
TASKS = 8
CHUNK = 1 << 20
THRESHOLD = 0.5


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """The bucket of every n-gram of the lower-cased text, with one space for any white space, piece by piece."""
    codes = np.frombuffer(f" {re.sub(r'\s+', ' ', text.lower()).strip()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for at in range(0, len(codes), CHUNK):
        part = codes[at : at + CHUNK + SIZES[-1] - 1]
        starts = min(len(codes) - at, CHUNK)
        hashes = np.zeros(len(part), np.uint32)
        for n in range(1, SIZES[-1] + 1):
            if len(part) < n:
                break
            hashes = (hashes[: len(part) - n + 1] ^ part[n - 1 :]) * np.uint32(0x85EBCA6B)
            hashes ^= hashes >> np.uint32(15)
            if n in SIZES:
                yield (hashes[:starts] ^ np.uint32(n)) % np.uint32(BUCKETS)


class Classifier:
    """Weights of the chosen n-grams, by bucket."""

    def __init__(self, buckets: np.ndarray, ratios: np.ndarray):
        self.place = np.full(BUCKETS, len(buckets), np.int32)
        self.place[buckets] = np.arange(len(buckets))
        self.ratios = ratios
        self.weights, self.bias = np.ones(len(buckets)), 0.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Places and values of the chosen n-grams that occur in the whole text."""
        counts, total = np.zeros(len(self.ratios) + 1, np.int64), 0
        for buckets in ngram_buckets(text):
            counts += np.bincount(self.place[buckets], minlength=len(counts))
            total += len(buckets)
        found = np.flatnonzero(counts[:-1])
        return found, np.log1p(1000 * counts[found] / max(total, 1)) * self.ratios[found]

    def fit(self, places: list[np.ndarray], values: list[np.ndarray], toxic: np.ndarray, steps: int = 200, rate: float = 0.02, decay: float = 1e-4) -> None:
        """Logistic regression by full gradient steps; both classes weigh the same."""
        owner = np.repeat(np.arange(len(places)), [len(p) for p in places])
        place, value = np.concatenate(places), np.concatenate(values)
        share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
        weights, mean, square = (np.zeros(len(self.ratios) + 1) for _ in range(3))
        for step in range(1, steps + 1):
            scores = np.bincount(owner, weights[place] * value, len(places)) + weights[-1]
            error = (1 / (1 + np.exp(-scores)) - toxic) * share
            slope = np.append(np.bincount(place, error[owner] * value, len(self.ratios)) + decay * weights[:-1], error.sum())
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights, self.bias = weights[:-1], weights[-1]

    def score(self, text: str) -> float:
        places, values = self.features(text)
        return float(1 / (1 + np.exp(-(self.weights[places] @ values + self.bias))))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """For each bucket, how often its n-grams occur in toxic and in other texts, and in how many texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, last, text_number = np.zeros((3, BUCKETS), np.int64), np.zeros(BUCKETS, np.int64), 0
        for rows in small_batches(batches):
            for text, toxic in zip(rows.column("text").to_pylist(), rows.column("toxic").to_pylist()):
                text_number += 1
                for buckets in ngram_buckets(text):
                    found, times = np.unique(buckets, return_counts=True)
                    counts[0 if toxic else 1, found] += times
                    counts[2, found[last[found] != text_number]] += 1
                    last[found] = text_number
        used = np.flatnonzero(counts[2])
        for at in range(0, len(used), 1 << 16):
            part = used[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), *map(pa.array, counts[:, part])], names=["bucket", "toxic", "other", "texts"])

    counted = texts.select("text", "toxic").mapInArrow(run, "bucket long, toxic long, other long, texts long")
    return counted.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("toxic", "other", "texts")])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Classifier | None:
    """Fit on at most ``sample_rows`` different labelled texts of either class, chosen by a hash of the text.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (1: toxic). None without labelled
    texts of both classes.
    """
    known = docs.select("doc_id", F.xxhash64("text").alias("order")).join(labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic")), "doc_id")
    # copies of a text would take the places of others
    known = known.groupBy("order", "toxic").agg(F.min("doc_id").alias("doc_id"))
    chosen = [known.where(c).orderBy("order").limit(sample_rows) for c in ("toxic", "NOT toxic")]
    chosen = chosen[0].union(chosen[1]).select("doc_id", "toxic")
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(TASKS, "doc_id").persist()
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        texts.unpersist()
        return None
    counts = count_ngrams(texts).persist()
    toxic, other = counts.agg(F.sum("toxic"), F.sum("other")).first()
    ratio = F.log((F.col("toxic") + 1) / (toxic + 1)) - F.log((F.col("other") + 1) / (other + 1))
    strongest = counts.where(F.col("texts") >= LEAST_TEXTS).select("bucket", ratio.alias("ratio"), "texts").orderBy(F.desc(F.abs("ratio") * F.sqrt("texts")), "bucket")
    ngrams = strongest.limit(NGRAMS).collect()
    counts.unpersist()
    model = Classifier(np.array([r.bucket for r in ngrams], np.int64), np.array([r.ratio for r in ngrams], float))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            found = [model.features(t) for t in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("toxic"), pa.array([p.astype(np.int32) for p, _ in found], pa.list_(pa.int32())), pa.array([v for _, v in found], pa.list_(pa.float64()))],
                names=["doc_id", "toxic", "places", "value"],
            )

    rows = texts.select("doc_id", "toxic", "text").mapInArrow(run, "doc_id long, toxic boolean, places array<int>, value array<double>").orderBy("doc_id").collect()
    texts.unpersist()
    model.fit([np.array(r.places, np.int64) for r in rows], [np.array(r.value, float) for r in rows], np.array([r.toxic for r in rows]))
    return model


def score_toxicity(docs: DataFrame, model: Classifier | None, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``kept``, a struct of all columns but the text, so that no name can clash, with score and predicted.

    The score is between 0 and 1, higher for toxic texts; predicted is 1 from ``threshold`` on.
    Null texts are scored as empty ones, repeated rows alike, and an empty table gives an empty
    one. Without a model every score is 0, as nothing is known to be toxic.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("kept")
    source = docs.select(kept, F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = source.select("kept").schema.add("score", "double")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            scores = [model.score(t) for t in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("kept"), pa.array(scores, pa.float64())], names=schema.names)

    scored = source.mapInArrow(run, schema) if model else source.select("kept", F.lit(0.0).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learned from labels of documents that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, base, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = train(docs.where("NOT held_out"), read_table(spark, base, "labels"))
    return score_toxicity(docs, model).select("kept.doc_id", "kept.held_out", "score", "predicted")
