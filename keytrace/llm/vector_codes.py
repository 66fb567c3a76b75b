"""Vectors as short codes: each of their parts is replaced by the nearest entry of a codebook.

The codebooks are fitted by k-means for every part. A vector's part keeps an upper bound on the
distance to its own entry and a lower bound on that to any other, both stamped with the round in
which they were exact. All earlier codebooks are retained, so a later round loosens a bound by
how far the entry really is from where it was then, which is never more than the sum of its
moves. Only where the bounds meet are all entries compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrace.llm.shared import join_groups, read_table, settle

# what is kept for each part: its code, the two bounds and their rounds
CODE, UPPER, UPPER_ROUND, LOWER, LOWER_ROUND = range(5)
SLACK = 1e-5  # more than single precision loses


def moves(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How far each entry now is from where it was in each round, and the farthest of all others.

    A codebook has the shape (parts, entries, components); both results (rounds, parts, entries).
    """
    own = np.sqrt(((np.stack(history) - history[-1]) ** 2).sum(3, dtype=np.float64))
    others = np.repeat(own[:, :, None], own.shape[2], 2)
    others[:, :, np.arange(own.shape[2]), np.arange(own.shape[2])] = 0
    return own, others.max(3)


def assign(vectors: np.ndarray, state: np.ndarray, history: list[np.ndarray]) -> tuple[np.ndarray, int]:
    """The state after the newest codebook, and how many parts were compared with all entries.

    ``vectors`` is (rows, parts, components) and ``state`` (rows, 5, parts).
    """
    state, now, (own, others) = state.copy(), len(history) - 1, moves(history)
    scanned = 0
    for part, book in enumerate(history[-1]):
        code, upper, upper_round, lower, lower_round = state[:, :, part].T
        code, since = code.astype(np.int64), lower_round.astype(np.int64)
        nearest_other = lower - others[since, part, code]
        open_ = np.flatnonzero(upper + own[upper_round.astype(np.int64), part, code] >= nearest_other)
        # the exact distance to the own entry may settle it
        exact = np.sqrt(((vectors[open_, part] - book[code[open_]]) ** 2).sum(1)) * (1 + SLACK)
        state[open_, UPPER, part], state[open_, UPPER_ROUND, part] = exact, now
        open_ = open_[exact >= nearest_other[open_]]
        scanned += len(open_)
        distance = ((vectors[open_, part][:, None] - book) ** 2).sum(2)
        best = distance.argmin(1)
        row = np.arange(len(open_))
        state[open_, CODE, part] = best
        state[open_, UPPER, part] = np.sqrt(distance[row, best]) * (1 + SLACK)
        second = distance.astype(np.float64)
        second[row, best] = np.inf
        state[open_, LOWER, part] = np.sqrt(second.min(1)) * (1 - SLACK)
        state[open_, LOWER_ROUND, part] = now
    return state, scanned


def _vectors(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, parts, -1)


def _state(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    return batch.column("state").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, 5, parts)


def _next(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``rows`` with the state that follows from the newest codebook."""
    parts, history = len(history[0]), list(history)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state, _ = assign(_vectors(batch, parts), _state(batch, parts), history)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * 5 * parts
            flat = pa.ListArray.from_arrays(pa.array(offsets), pa.array(state.ravel().astype(np.float32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], flat], names=batch.schema.names)

    return rows.mapInArrow(run, rows.schema)


def _sums(rows: DataFrame, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry the sum and the number of the parts that have its code."""
    parts, entries, width = book.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors, codes = _vectors(batch, parts), _state(batch, parts)[:, CODE].astype(np.int64)
            for part in range(parts):
                np.add.at(total[part, :, :width], codes[:, part], vectors[:, part])
                total[part, :, width] += np.bincount(codes[:, part], minlength=entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["place", "total"])

    found = rows.select("vector", "state").mapInArrow(run, "place int, total long").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros((parts, entries, width + 1), np.int64)
    for row in found.collect():
        total.flat[row.place] = row.total
    return total[:, :, :width], total[:, :, width:]


def compress(vectors: DataFrame, starts: list[list[int]], parts: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Codes for all vectors, and the codebooks (parts, entries, components) that they refer to.

    ``vectors`` has vector, an array of whole numbers, and any other columns; the parts of
    ``starts``, at most 256 vectors, are the first entries. Null vectors, those with null
    components and those of another length than the starts take no part. Squared distances must
    stay below 2^53. Returns ``kept``, a struct of the other columns, so that no name can clash;
    code, one byte for each part; error, the squared distance to what the code stands for. Equal
    rows are kept, ties go to the earlier entry, an unused entry stays as it is, and without
    starts the result is empty.
    """
    spark = vectors.sparkSession
    others = [F.col(f"`{c}`") for c in vectors.columns if c != "vector"]
    length = len(starts[0]) if starts else 0
    usable = (F.size("vector") == length) & F.forall("vector", lambda x: x.isNotNull())
    # bounds that always meet, so that the first round compares everything
    state = F.array_repeat(F.lit(0.0).cast("float"), 5 * parts)
    rows = vectors.where(usable if length else F.lit(False)).select(F.struct(*others).alias("kept"), F.col("vector").cast("array<long>").alias("vector"), state.alias("state"))
    schema = rows.select("kept").schema.add("code", "binary").add("error", "long")
    if not length:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    if length % parts:
        raise ValueError(f"{length} components can't be cut into {parts} equal parts")

    history = [np.array(starts, np.int64).reshape(len(starts), parts, -1).transpose(1, 0, 2)]
    before = None
    for _ in range(rounds):
        # each state follows from the one before by steps within a task, so a lost one is made again
        rows = _next(rows, history).persist(StorageLevel.MEMORY_AND_DISK)
        sums, counts = _sums(rows, history[-1])
        if before is not None:
            before.unpersist()
        before = rows
        history.append(np.where(counts > 0, sums // np.maximum(counts, 1), history[-1]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = _vectors(batch, parts)
            codes = assign(split, _state(batch, parts), history)[0][:, CODE].astype(np.uint8)
            error = sum(((split[:, p] - history[-1][p][codes[:, p]]) ** 2).sum(1) for p in range(parts))
            yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], names=schema.names)

    coded = settle(rows.mapInArrow(run, schema))
    rows.unpersist()
    return coded, history[-1]


def embedding_codes(spark: SparkSession, base: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Every finite embedding as one byte for each of its parts, on components in steps of 1/4096."""
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 4096))
    vectors = read_table(spark, base, "embeddings").where(finite).select("vec_id", "label", scaled.alias("vector"))
    starts = [r.vector for r in vectors.orderBy("vec_id", "vector").limit(entries).collect()]
    coded, books = compress(vectors, starts, parts, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # as a struct, a null label equals another
    coded = coded.select("kept.vec_id", F.struct("kept.label").alias("group"), F.lower(F.hex("code")).alias("code"), "error")
    errors = coded.groupBy("group").agg(F.sum("error").alias("label_error"))
    return join_groups(coded, errors, ["group"]).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
