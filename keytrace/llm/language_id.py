"""Language identification by a convolutional network over bytes.

Filters of several widths slide over a window of bytes, each keeps its largest response, and a
softmax layer turns those into a probability for each language. The network is trained in numpy
on excerpts of labelled documents. To classify a text, it is applied to all its windows in
batches, and their probabilities are averaged by the number of bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keytrace.llm.bpe import small_batches
from keytrace.llm.shared import held_out, read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
BATCH = 256
EXCERPTS = 500
EXCERPT_CHARS = 1024
TASK_GROUPS = 256
UNKNOWN = "und"


class ByteNetwork:
    """One table of responses for each filter width and byte position, then a linear layer."""

    def __init__(self, labels: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.tables = [[rng.normal(0, 0.3, (256, FILTERS)).astype(np.float32) for _ in range(w)] for w in WIDTHS]
        self.weights = np.zeros((len(WIDTHS) * FILTERS + 1, len(labels)), np.float32)

    def _pool(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of each filter in each window, at least 0, and where it is."""
        best, where = [], []
        for tables in self.tables:
            n = WINDOW - len(tables) + 1
            response = tables[0][windows[:, :n]]
            for j, table in enumerate(tables[1:], 1):
                response += table[windows[:, j : j + n]]
            where.append(response)
            best.append(response.max(1))
        return np.maximum(np.concatenate([*best, np.ones((len(windows), 1), np.float32)], 1), 0), where

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        scores = self._pool(windows)[0] @ self.weights
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def train(self, windows: np.ndarray, target: np.ndarray, epochs: int = 6, rate: float = 0.05, seed: int = 0) -> None:
        """Adaptive gradient steps on the cross entropy; only a filter's largest response passes its gradient on."""
        rng = np.random.default_rng(seed)
        sums = [[np.full_like(t, 1e-3) for t in tables] for tables in self.tables]
        weight_sum = np.full_like(self.weights, 1e-3)
        columns = np.arange(FILTERS)
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
                x = windows[part]
                pooled, responses = self._pool(x)
                scores = pooled @ self.weights
                error = np.exp(scores - scores.max(1, keepdims=True))
                error /= error.sum(1, keepdims=True)
                error[np.arange(len(part)), target[part]] -= 1
                error /= len(part)
                back = (error @ self.weights.T)[:, :-1] * (pooled[:, :-1] > 0)
                gradient = pooled.T @ error
                weight_sum += gradient**2
                self.weights -= rate * gradient / np.sqrt(weight_sum)
                for i, (tables, response) in enumerate(zip(self.tables, responses)):
                    place = response.argmax(1)
                    slope = back[:, i * FILTERS : (i + 1) * FILTERS]
                    for j, table in enumerate(tables):
                        step = np.zeros_like(table)
                        np.add.at(step, (np.take_along_axis(x, place + j, 1), columns), slope)
                        sums[i][j] += step**2
                        table -= rate * step / np.sqrt(sums[i][j])


def text_windows(text: bytes) -> np.ndarray:
    """The whole text in rows of ``WINDOW`` bytes, the last one filled up with zeros."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def train_on(samples: list[tuple[str, str]], seed: int = 0) -> ByteNetwork | None:
    """A network from pairs of text and label; None if there are none."""
    if not samples:
        return None
    labels = sorted({label for _, label in samples})
    parts = [(text_windows(text.encode()), labels.index(label)) for text, label in samples]
    network = ByteNetwork(labels, seed)
    network.train(np.concatenate([p for p, _ in parts]), np.repeat([t for _, t in parts], [len(p) for p, _ in parts]))
    return network


def labelled_excerpts(docs: DataFrame, excerpts: int = EXCERPTS, text: str = "text", label: str = "lang") -> DataFrame:
    """Up to ``excerpts`` excerpts for each label, from anywhere in the texts, chosen by a hash of the text."""
    length = F.length(text) - EXCERPT_CHARS
    start = F.when(length > 0, F.pmod(F.xxhash64(text), length.cast("long"))).otherwise(0).cast("int") + 1
    rows = docs.where(F.col(text).rlike(r"\p{L}") & F.col(label).isNotNull())
    rows = rows.select(F.substring(F.col(text), start, F.lit(EXCERPT_CHARS)).alias("text"), F.col(label).alias("label"), F.xxhash64(text).alias("_order"))
    # copies of a text would take the places of others
    rows = rows.dropDuplicates(["label", "_order"])
    # every task offers its first excerpts, so these are thinned out in groups of tasks before a label's come together
    rows = rows.withColumn("_tasks", F.spark_partition_id() % TASK_GROUPS)
    for groups in (["label", "_tasks"], ["label"]):
        rank = F.row_number().over(W.partitionBy(*groups).orderBy("_order", "text"))
        rows = rows.withColumn("_rank", rank).where(F.col("_rank") <= excerpts)
    return rows.orderBy("label", "_rank").select("text", "label")


def identify(docs: DataFrame, network: ByteNetwork | None, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` plus lang_pred and score, the language's mean probability over the whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if there
    is no network. Repeated rows get the same result, an empty table an empty one.
    """
    source = docs.select(*keep, F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("_text"))
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            texts = [t.encode() if t and network else b"" for t in rows.column("_text").to_pylist()]
            used = np.array([i for i, t in enumerate(texts) if t], np.int64)
            sums = np.zeros((len(texts), len(network.labels) if network else 1))
            pending, owners = [], []
            size = 0

            def flush() -> None:
                if pending:
                    windows, owner = np.concatenate(pending), np.concatenate(owners)
                    bytes_ = (windows != 0).sum(1)
                    for at in range(0, len(windows), BATCH):
                        part = slice(at, at + BATCH)
                        np.add.at(sums, owner[part], network.probabilities(windows[part]) * bytes_[part, None])
                    pending.clear()
                    owners.clear()

            for i in used.tolist():
                for at in range(0, len(texts[i]), BATCH * WINDOW):
                    pending.append(text_windows(texts[i][at : at + BATCH * WINDOW]))
                    owners.append(np.full(len(pending[-1]), i))
                    size += len(pending[-1])
                    if size >= 8 * BATCH:
                        flush()
                        size = 0
            flush()
            best = sums.argmax(1)
            score = sums.max(1) / np.maximum(sums.sum(1), 1e-9)
            found = [network.labels[b] if t else UNKNOWN for b, t in zip(best.tolist(), texts)]
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(found, pa.string()), pa.array(np.minimum(score, 1.0))], names=schema.names)

    return source.mapInArrow(run, schema)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, base, "documents").withColumn("held_out", held_out("doc_id"))
    samples = [(r["text"], r["label"]) for r in labelled_excerpts(docs.where("NOT held_out")).collect()]
    return identify(docs, train_on(samples), keep=("doc_id", "held_out"))
